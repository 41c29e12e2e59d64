WITH s AS (
  SELECT s.subscription_id, s.user_id, CAST(s.started_at AS DATE) AS a,
         CAST(coalesce(s.ended_at, TIMESTAMP '2025-12-31 00:00:00') AS DATE) AS b,
         CAST(round_even(coalesce(p.monthly_price, 9.99) / 30, 2) AS DECIMAL(18,2)) AS daily_price
  FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
)
SELECT subscription_id, user_id, CAST(d AS DATE) AS day, daily_price
FROM s, range(s.a, s.b + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
WHERE s.a <= s.b
