WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), d AS (
  SELECT driver_id, count(*) AS orders, count(*) FILTER (WHERE status = 'completed') AS deliveries,
         avg(actual_delivery_mins) FILTER (WHERE status = 'completed') AS mean_delivery_mins,
         count(*) FILTER (WHERE status = 'completed' AND actual_delivery_mins - estimated_delivery_mins <= 0) AS ontime,
         count(*) FILTER (WHERE status = 'completed' AND actual_delivery_mins IS NOT NULL) AS timed,
         count(DISTINCT CAST(created_at AS DATE)) FILTER (WHERE status = 'completed') AS working_days,
         count(*) FILTER (WHERE status = 'refunded'
                          OR (status = 'completed' AND actual_delivery_mins - estimated_delivery_mins > 10)) AS incidents
  FROM cur WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT driver_id, orders, deliveries, mean_delivery_mins,
       CASE WHEN timed = 0 THEN NULL ELSE ontime::DOUBLE / timed END AS on_time_share, working_days,
       CASE WHEN working_days = 0 THEN NULL ELSE deliveries::DOUBLE / working_days END AS deliveries_per_working_day,
       incidents, incidents::DOUBLE / orders AS incident_rate
FROM d
