WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(created_at AS DATE) AS day, count(*) AS orders FROM cur WHERE status = 'completed' GROUP BY 1
