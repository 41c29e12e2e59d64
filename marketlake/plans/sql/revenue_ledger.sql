WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), wk AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS d,
         sum(subtotal) AS s, sum(delivery_fee) AS f, sum(tip_amount) AS t
  FROM cur WHERE status = 'completed' GROUP BY 1
), months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS next_start
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
), subs AS (
  SELECT s.*, coalesce(p.monthly_price, 9.99) AS price
  FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
), lines AS (
  SELECT 0 AS part, d AS date, 1 AS k, 'b2c_commission' AS source, round_even(s * 0.20, 2) AS amount FROM wk
  UNION ALL SELECT 0, d, 2, 'delivery_fees', round_even(f * 0.60, 2) FROM wk
  UNION ALL SELECT 0, d, 3, 'tips', round_even(t, 2) FROM wk
  UNION ALL
  SELECT 1, CAST(date_trunc('week', order_date) AS DATE), 0, 'b2b_catering', round_even(sum(total) * 0.20, 2)
  FROM catering_orders WHERE status = 'delivered' GROUP BY 2
  UNION ALL
  SELECT 2, month, 0, 'subscriptions', sum(price)
  FROM months JOIN subs ON subs.started_at <= months.next_start
   AND (subs.ended_at IS NULL OR subs.ended_at >= CAST(months.month AS TIMESTAMP))
  GROUP BY month
)
SELECT row_number() OVER (ORDER BY part, date, k) AS revenue_line_id, date, source,
       CAST(amount AS DECIMAL(18,2)) AS amount
FROM lines
