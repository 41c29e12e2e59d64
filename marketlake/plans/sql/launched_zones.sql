WITH d AS (SELECT user_id, CAST(greatest(1, (year(created_at) - 2024) * 12 + month(created_at)) AS INTEGER) AS month_no
           FROM diners)
SELECT d.user_id, z.zone_id, d.month_no FROM d JOIN zones z ON z.launch_month <= d.month_no
