WITH cur AS (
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
), wk AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS d,
         sum(subtotal) AS s, sum(delivery_fee) AS f, sum(tip_amount) AS t
  FROM pass WHERE status = 'completed' GROUP BY 1
), months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS next_start
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
), subs_priced AS (
  SELECT s.*, coalesce(p.monthly_price, 9.99) AS price
  FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
), ledger AS (
  SELECT 0 AS part, d AS date, 1 AS k, 'b2c_commission' AS source, round_even(s * 0.20, 2) AS amount FROM wk
  UNION ALL SELECT 0, d, 2, 'delivery_fees', round_even(f * 0.60, 2) FROM wk
  UNION ALL SELECT 0, d, 3, 'tips', round_even(t, 2) FROM wk
  UNION ALL
  SELECT 1, CAST(date_trunc('week', order_date) AS DATE), 0, 'b2b_catering', round_even(sum(total) * 0.20, 2)
  FROM catering_orders WHERE status = 'delivered' GROUP BY 2
  UNION ALL
  SELECT 2, month, 0, 'subscriptions', sum(price)
  FROM months JOIN subs_priced s ON s.started_at <= months.next_start
   AND (s.ended_at IS NULL OR s.ended_at >= CAST(months.month AS TIMESTAMP))
  GROUP BY month
)
SELECT row_number() OVER (ORDER BY part, date, k) AS revenue_line_id, date, source,
       CAST(amount AS DECIMAL(18,2)) AS amount
FROM ledger
