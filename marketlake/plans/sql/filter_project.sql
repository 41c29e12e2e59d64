WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, user_id, status, total FROM cur
WHERE status IN ('refunded', 'cancelled') AND platform = 'ios' AND zone_id IN (1, 2, 3)
