WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), active AS (
  SELECT date_trunc('month', created_at)::DATE AS month FROM cur UNION ALL SELECT date_trunc('month', order_date)::DATE FROM catering_orders
), months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS following
  FROM range((SELECT min(month) FROM active), (SELECT max(month) + INTERVAL 1 DAY FROM active), INTERVAL 1 MONTH) r(m)
), subs AS (
  SELECT s.*, coalesce(p.monthly_price, 9.99) AS price FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
), r AS (
  SELECT month,
         CAST(round_even(coalesce((SELECT sum(subtotal) * 0.20 + sum(delivery_fee) * 0.60 FROM cur WHERE status = 'completed' AND date_trunc('month', created_at) = month), 0)
                  + coalesce((SELECT sum(total) * 0.20 FROM catering_orders WHERE status = 'delivered' AND date_trunc('month', order_date) = month), 0)
                  + coalesce((SELECT sum(price) FROM subs WHERE started_at <= following AND (ended_at IS NULL OR ended_at >= CAST(month AS TIMESTAMP))), 0), 2) AS DECIMAL(18,2)) AS revenue,
         (SELECT count(*) FROM company_records WHERE kind = 'employee' AND date < following AND (end_date IS NULL OR end_date >= following)) AS headcount
  FROM months
)
SELECT *, CASE WHEN headcount = 0 THEN NULL ELSE revenue::DOUBLE / headcount END AS revenue_per_employee FROM r
