WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT zone_id, driver_id, status, CAST(created_at AS DATE) AS day,
         CASE WHEN dayofweek(created_at) IN (5, 6, 0) THEN 'weekend' ELSE 'weekday' END AS kind,
         coalesce(status = 'completed' AND actual_delivery_mins - estimated_delivery_mins > 10, false) AS severe
  FROM cur
), daily AS (
  SELECT zone_id, kind, day, count(*) AS n, count(DISTINCT driver_id) AS drivers,
         count(*) FILTER (WHERE status = 'completed') AS done, count(*) FILTER (WHERE severe) AS late
  FROM o GROUP BY 1, 2, 3
), k AS (
  SELECT zone_id, kind, sum(drivers)::DOUBLE * 100 / sum(n) AS dp,
         CASE WHEN sum(done) = 0 THEN NULL ELSE sum(late)::DOUBLE / sum(done) END AS ls
  FROM daily GROUP BY 1, 2
), w AS (
  SELECT zone_id,
         max(dp) FILTER (WHERE kind = 'weekday') AS weekday_drivers_per_100,
         max(dp) FILTER (WHERE kind = 'weekend') AS weekend_drivers_per_100,
         max(ls) FILTER (WHERE kind = 'weekday') AS weekday_late_share,
         max(ls) FILTER (WHERE kind = 'weekend') AS weekend_late_share
  FROM k GROUP BY 1
)
SELECT *, coalesce(weekend_drivers_per_100 < weekday_drivers_per_100 AND weekend_late_share > weekday_late_share, false) AS gap
FROM w
