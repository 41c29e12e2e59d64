WITH RECURSIVE cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), firsts AS (
  SELECT order_id FROM cur WHERE status = 'completed'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
), cand AS (
  SELECT c.order_id, c.user_id, c.promo_code_id, c.created_at, p.max_uses, p.max_uses_per_user,
         row_number() OVER (PARTITION BY c.promo_code_id ORDER BY c.created_at, c.order_id) AS rn
  FROM cur c JOIN promo_codes p USING (promo_code_id) LEFT JOIN firsts f USING (order_id)
  WHERE c.status = 'completed' AND p.valid_from <= c.created_at AND c.created_at <= p.valid_until
    AND c.subtotal >= p.min_order_value AND (NOT p.is_first_order_only OR f.order_id IS NOT NULL)
), walk AS (
  SELECT promo_code_id, rn, order_id, (max_uses > 0 AND max_uses_per_user > 0) AS redeemed,
         CASE WHEN max_uses > 0 AND max_uses_per_user > 0 THEN [user_id] ELSE [] END AS users
  FROM cand WHERE rn = 1
  UNION ALL
  SELECT c.promo_code_id, c.rn, c.order_id,
         len(w.users) < c.max_uses AND len(list_filter(w.users, lambda x: x = c.user_id)) < c.max_uses_per_user,
         CASE WHEN len(w.users) < c.max_uses AND len(list_filter(w.users, lambda x: x = c.user_id)) < c.max_uses_per_user
              THEN list_append(w.users, c.user_id) ELSE w.users END
  FROM walk w JOIN cand c ON c.promo_code_id = w.promo_code_id AND c.rn = w.rn + 1
), used AS (
  SELECT c.* FROM cand c JOIN walk w USING (order_id) WHERE w.redeemed
)
SELECT row_number() OVER (ORDER BY created_at, order_id) AS usage_id, promo_code_id, user_id, order_id,
       created_at AS used_at
FROM used
