WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, user_id, restaurant_id,
       row_number() OVER (PARTITION BY user_id, restaurant_id ORDER BY created_at, order_id) > 1 AS is_reorder
FROM cur
