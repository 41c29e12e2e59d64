WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT isodow(created_at) AS weekday, hour(created_at) AS hour, count(*) AS orders,
         count(*) FILTER (WHERE status = 'completed') AS completed
  FROM cur GROUP BY 1, 2
)
SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour, coalesce(c.orders, 0) AS orders, coalesce(c.completed, 0) AS completed
FROM range(1, 8) a(w) CROSS JOIN range(0, 24) b(h) LEFT JOIN c ON c.weekday = w AND c.hour = h
