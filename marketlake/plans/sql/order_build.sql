WITH RECURSIVE cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (
  SELECT order_id, sum(unit_price * quantity) AS s
  FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) GROUP BY order_id
), j AS (
  SELECT c.*, CAST(round_even(coalesce(l.s, 0), 2) AS DECIMAL(18,2)) AS new_subtotal,
         round(2 * 6371.0 * asin(sqrt(pow(sin(radians(coalesce(d.lat, 37.77) - coalesce(r.lat, 37.77)) / 2), 2)
             + cos(radians(coalesce(r.lat, 37.77))) * cos(radians(coalesce(d.lat, 37.77)))
             * pow(sin(radians(coalesce(d.lng, -122.42) - coalesce(r.lng, -122.42)) / 2), 2))) * 1.3, 2) AS road_km
  FROM cur c LEFT JOIN restaurants r USING (restaurant_id) LEFT JOIN diners d USING (user_id)
  LEFT JOIN lines l USING (order_id)
), priced AS (
  SELECT * EXCLUDE (subtotal, delivery_fee, new_subtotal), new_subtotal AS subtotal,
         CAST(round_even(least(2.49 + 0.80 * CAST(road_km AS DECIMAL(18,2)), 8.99), 2) AS DECIMAL(18,2)) AS delivery_fee
  FROM j
), subs AS (
  SELECT s.*, p.free_delivery_threshold, p.discount_percent
  FROM user_subscriptions s JOIN subscription_plans p USING (plan_id)
  WHERE s.status IN ('active', 'cancelled')
), m AS (
  SELECT c.*, s.subscription_id, s.free_delivery_threshold, s.discount_percent
  FROM priced c LEFT JOIN subs s
    ON s.user_id = c.user_id AND s.started_at <= c.created_at
   AND c.created_at <= coalesce(s.ended_at, TIMESTAMP '2026-01-01 00:00:00')
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY s.started_at DESC NULLS LAST,
                                                            s.subscription_id DESC NULLS LAST) = 1
), b AS (
  SELECT *, subscription_id IS NOT NULL AND subtotal >= free_delivery_threshold AS waive,
         CASE WHEN subscription_id IS NOT NULL THEN round_even(subtotal * discount_percent / 100, 2) ELSE 0 END AS pct
  FROM m
), pass AS (
  SELECT order_id, user_id, created_at, status, promo_code_id, subtotal, tip_amount,
         CAST(CASE WHEN waive THEN 0 ELSE delivery_fee END AS DECIMAL(18,2)) AS delivery_fee,
         CAST(discount_amount + CASE WHEN waive THEN delivery_fee ELSE 0 END + pct AS DECIMAL(18,2)) AS discount_amount
  FROM b
), firsts AS (
  SELECT order_id FROM pass WHERE status = 'completed'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
), cand AS (
  SELECT c.order_id, c.user_id, c.promo_code_id, c.created_at, p.max_uses, p.max_uses_per_user,
         row_number() OVER (PARTITION BY c.promo_code_id ORDER BY c.created_at, c.order_id) AS rn
  FROM pass c JOIN promo_codes p USING (promo_code_id) LEFT JOIN firsts f USING (order_id)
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
  SELECT c.order_id, c.promo_code_id FROM cand c JOIN walk w USING (order_id) WHERE w.redeemed
), applied AS (
  SELECT u.order_id, u.promo_code_id,
         CAST(CASE p.discount_type WHEN 'percent' THEN round_even(o.subtotal * p.discount_value / 100, 2)
                                   WHEN 'fixed' THEN p.discount_value
                                   WHEN 'free_delivery' THEN o.delivery_fee ELSE 0 END AS DECIMAL(18,2)) AS discount_applied
  FROM used u JOIN pass o USING (order_id) JOIN promo_codes p ON p.promo_code_id = u.promo_code_id
), final AS (
  SELECT o.order_id, o.subtotal, o.delivery_fee, o.tip_amount, b.subscription_id IS NOT NULL AS subscribed,
         a.promo_code_id, a.discount_applied,
         CAST(o.discount_amount + coalesce(a.discount_applied, 0) AS DECIMAL(18,2)) AS discount_amount
  FROM pass o JOIN b USING (order_id) LEFT JOIN applied a USING (order_id)
)
SELECT c.order_id, c.user_id, c.restaurant_id, c.zone_id, c.created_at, c.status, c.platform, c.payment_method,
       p.road_km, f.subtotal, f.delivery_fee, f.discount_amount, f.tip_amount,
       CAST(f.subtotal + f.delivery_fee - f.discount_amount + f.tip_amount AS DECIMAL(18,2)) AS total,
       row_number() OVER (PARTITION BY c.user_id, c.restaurant_id ORDER BY c.created_at, c.order_id) > 1 AS is_reorder,
       f.subscribed, f.promo_code_id, f.discount_applied
FROM cur c JOIN priced p USING (order_id) JOIN final f USING (order_id)
