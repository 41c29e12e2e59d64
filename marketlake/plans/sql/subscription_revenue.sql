WITH months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS next_start
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
), subs AS (
  SELECT s.*, coalesce(p.monthly_price, 9.99) AS price
  FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
)
SELECT month, 'subscriptions' AS source, CAST(sum(price) AS DECIMAL(18,2)) AS amount, count(*) AS subscriptions
FROM months JOIN subs
  ON subs.started_at <= months.next_start
 AND (subs.ended_at IS NULL OR subs.ended_at >= CAST(months.month AS TIMESTAMP))
GROUP BY month
