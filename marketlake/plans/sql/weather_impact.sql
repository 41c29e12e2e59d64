WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT zone_id, date_trunc('hour', created_at) AS h, CASE WHEN status = 'completed' THEN actual_delivery_mins END AS mins FROM cur
), r AS (
  SELECT zone_id, date_trunc('hour', started_at) AS h, condition, temperature FROM zone_log
  WHERE kind = 'weather' AND condition IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zone_id, date_trunc('hour', started_at) ORDER BY log_id) = 1
), per AS (
  SELECT r.zone_id, r.h, condition, temperature, count(o.h) AS n FROM r LEFT JOIN o ON r.zone_id = o.zone_id AND r.h = o.h GROUP BY ALL
), hours AS (
  SELECT condition, count(*) AS zone_hours, sum(n)::BIGINT AS orders, corr(n, temperature) AS oc FROM per GROUP BY condition
), d AS (
  SELECT condition, avg(mins) AS m, corr(mins, temperature) AS dc FROM o JOIN r ON r.zone_id = o.zone_id AND r.h = o.h WHERE mins IS NOT NULL GROUP BY condition
)
SELECT condition, zone_hours, orders, orders / zone_hours::DOUBLE AS orders_per_hour, m AS mean_delivery_mins,
       oc AS orders_temp_corr, dc AS delivery_temp_corr
FROM hours LEFT JOIN d USING (condition)
