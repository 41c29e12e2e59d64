WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2025-12-02', INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT u.user_id, u.started_at, u.ended_at, coalesce(p.monthly_price, 9.99) AS price
  FROM user_subscriptions u LEFT JOIN subscription_plans p USING (plan_id)
), cur AS (
  SELECT s.user_id, m.month, sum(price) AS mrr FROM s JOIN months m
    ON s.started_at <= CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)
   AND (s.ended_at IS NULL OR CAST(s.ended_at AS DATE) >= m.month)
  GROUP BY 1, 2
), both_ AS (
  SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
         coalesce(a.mrr, 0) AS mrr, coalesce(b.mrr, 0) AS prev
  FROM cur a FULL OUTER JOIN cur b ON a.user_id = b.user_id AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
), g AS (
  SELECT month, sum(prev) AS opening, sum(CASE WHEN prev = 0 AND mrr > 0 THEN mrr ELSE 0 END) AS new,
         sum(CASE WHEN prev > 0 AND mrr > prev THEN mrr - prev ELSE 0 END) AS expansion,
         sum(CASE WHEN prev > 0 AND mrr > 0 AND mrr < prev THEN prev - mrr ELSE 0 END) AS contraction,
         sum(CASE WHEN prev > 0 AND mrr = 0 THEN prev ELSE 0 END) AS churn, sum(mrr) AS closing,
         count(*) FILTER (WHERE mrr > 0) AS paying_diners
  FROM both_ WHERE month <= DATE '2025-12-01' GROUP BY 1
)
SELECT month, CAST(opening AS DECIMAL(18,2)) AS opening, CAST(new AS DECIMAL(18,2)) AS new,
       CAST(expansion AS DECIMAL(18,2)) AS expansion, CAST(contraction AS DECIMAL(18,2)) AS contraction,
       CAST(churn AS DECIMAL(18,2)) AS churn, CAST(closing AS DECIMAL(18,2)) AS closing, paying_diners,
       CASE WHEN opening = 0 THEN NULL ELSE (opening + expansion - contraction - churn)::DOUBLE / opening END AS net_revenue_retention
FROM g
