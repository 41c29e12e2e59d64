WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), p AS (
  SELECT CAST(created_at AS DATE) AS day,
         count(*) FILTER (WHERE status = 'completed') AS orders,
         count(DISTINCT driver_id) FILTER (WHERE status = 'completed') AS drivers,
         count(*) FILTER (WHERE status = 'completed' AND actual_delivery_mins <= estimated_delivery_mins) AS on_time
  FROM cur GROUP BY 1
), g AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) FROM p), (SELECT max(day) FROM p) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
f AS (SELECT g.day, coalesce(p.orders, 0) AS orders, coalesce(p.drivers, 0) AS drivers, coalesce(p.on_time, 0) AS on_time
      FROM g LEFT JOIN p USING (day))
SELECT day, orders, drivers, on_time, CASE WHEN orders = 0 THEN NULL ELSE on_time::DOUBLE / orders END AS on_time_rate,
       CASE WHEN sum(orders) OVER w = 0 THEN NULL ELSE (sum(on_time) OVER w)::DOUBLE / sum(orders) OVER w END AS trend_7d
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
