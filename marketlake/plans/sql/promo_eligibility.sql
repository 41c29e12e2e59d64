WITH RECURSIVE cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), firsts AS (
  SELECT order_id FROM cur WHERE status = 'completed'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
)
SELECT c.order_id, c.user_id, p.promo_code_id, c.created_at
FROM cur c JOIN promo_codes p ON p.valid_from <= c.created_at AND c.created_at <= p.valid_until
 AND c.subtotal >= p.min_order_value
LEFT JOIN firsts f ON f.order_id = c.order_id
WHERE c.status = 'completed' AND (NOT p.is_first_order_only OR f.order_id IS NOT NULL)
