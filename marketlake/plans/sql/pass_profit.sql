WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), m AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month
), earning AS (
  SELECT p.plan_id, m.month::DATE AS month, count(*) AS subscriptions, sum(p.monthly_price) AS income
  FROM user_subscriptions s JOIN subscription_plans p USING (plan_id)
  JOIN m ON s.started_at <= m.month + INTERVAL 1 MONTH AND (s.ended_at IS NULL OR s.ended_at >= m.month)
  GROUP BY 1, 2
), used AS (
  SELECT p.plan_id, date_trunc('month', c.created_at)::DATE AS month, c.subtotal, c.delivery_fee, p.free_delivery_threshold, p.discount_percent
  FROM cur c JOIN user_subscriptions s ON s.user_id = c.user_id AND s.started_at <= c.created_at AND (s.ended_at IS NULL OR c.created_at <= s.ended_at)
  JOIN subscription_plans p ON p.plan_id = s.plan_id
  WHERE c.status = 'completed' AND s.status IN ('active', 'cancelled')
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY s.started_at DESC, s.subscription_id DESC) = 1
), costs AS (
  SELECT plan_id, month, count(*) AS orders, sum(CASE WHEN subtotal >= free_delivery_threshold THEN delivery_fee ELSE 0 END) AS fees_waived,
         sum(round_even(subtotal * discount_percent / 100, 2)::DECIMAL(18,2)) AS discounts
  FROM used WHERE month BETWEEN DATE '2024-01-01' AND DATE '2025-12-01' GROUP BY 1, 2
), b AS (
  SELECT plan_id, month, coalesce(subscriptions, 0) AS subscriptions, coalesce(income, 0)::DECIMAL(18,2) AS income, coalesce(orders, 0) AS orders,
         coalesce(fees_waived, 0)::DECIMAL(18,2) AS fees_waived, coalesce(discounts, 0)::DECIMAL(18,2) AS discounts
  FROM earning FULL JOIN costs USING (plan_id, month)
)
SELECT *, (income - fees_waived - discounts)::DECIMAL(18,2) AS profit FROM b
