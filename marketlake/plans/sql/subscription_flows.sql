WITH s AS (
  SELECT s.*, coalesce(p.monthly_price, 9.99) AS price FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
), n AS (
  SELECT plan_id, ended_at, price,
         lead(plan_id) OVER w AS to_plan, lead(price) OVER w AS next_price, lead(subscription_id) OVER w AS next_id
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY started_at, subscription_id)
)
SELECT plan_id AS from_plan, to_plan,
       CASE WHEN next_id IS NULL THEN CASE WHEN ended_at IS NOT NULL THEN 'churn' ELSE 'open' END
            WHEN next_price > price THEN 'upgrade' WHEN next_price < price THEN 'downgrade' ELSE 'renewal' END AS flow,
       count(*) AS subscriptions
FROM n GROUP BY 1, 2, 3
