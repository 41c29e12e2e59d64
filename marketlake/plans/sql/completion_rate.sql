WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT count(*) AS orders, count(*) FILTER (WHERE status = 'completed') AS completed,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*) END AS rate
FROM cur
