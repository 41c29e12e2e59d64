WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT user_id, order_id, created_at, restaurant_id FROM cur WHERE status = 'completed'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
