WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), v AS (SELECT zone_id, count(*) AS orders FROM cur GROUP BY 1),
d AS (SELECT zone_id, count(*) AS deliveries, avg(actual_delivery_mins) AS mean_delivery_mins FROM cur
      WHERE status = 'completed' GROUP BY 1),
h AS (SELECT zone_id, count(DISTINCT (driver_id, date_trunc('hour', created_at))) AS driver_hours FROM cur
      WHERE status = 'completed' AND driver_id IS NOT NULL GROUP BY 1)
SELECT zone_id, orders, coalesce(deliveries, 0) AS deliveries, mean_delivery_mins, coalesce(driver_hours, 0) AS driver_hours,
       CASE WHEN driver_hours IS NULL OR driver_hours = 0 THEN NULL ELSE deliveries::DOUBLE / driver_hours END
         AS deliveries_per_driver_hour
FROM v LEFT JOIN d USING (zone_id) LEFT JOIN h USING (zone_id)
