WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT date_trunc('month', created_at)::DATE AS month,
         coalesce(round_even(sum(subtotal) FILTER (WHERE status = 'completed') * 0.20
                             + sum(delivery_fee) FILTER (WHERE status = 'completed') * 0.60, 2), 0) AS cr,
         coalesce(round_even(sum(discount_amount) FILTER (WHERE status = 'completed'), 2), 0) AS disc,
         coalesce(round_even(sum(total - tip_amount) FILTER (WHERE status = 'refunded'), 2), 0) AS refunds
  FROM cur GROUP BY 1
), b AS (
  SELECT date_trunc('month', order_date)::DATE AS month, round_even(sum(total) * 0.20, 2) AS br
  FROM catering_orders WHERE status = 'delivered' GROUP BY 1
), months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS next_start
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
), subs AS (
  SELECT s.*, coalesce(p.monthly_price, 9.99) AS price
  FROM user_subscriptions s LEFT JOIN subscription_plans p USING (plan_id)
), p AS (
  SELECT month, sum(price) AS pr FROM months JOIN subs
    ON subs.started_at <= months.next_start AND (subs.ended_at IS NULL OR subs.ended_at >= CAST(months.month AS TIMESTAMP))
  GROUP BY month
), m AS (
  SELECT coalesce(c.month, b.month, p.month) AS month,
         CAST(round_even(coalesce(cr, 0) + coalesce(br, 0) + coalesce(pr, 0) + coalesce(refunds, 0), 2) AS DECIMAL(18,2)) AS inflow,
         CAST(round_even(coalesce(disc, 0) + coalesce(refunds, 0), 2) AS DECIMAL(18,2)) AS outflow
  FROM c FULL OUTER JOIN b ON c.month = b.month
  FULL OUTER JOIN p ON coalesce(c.month, b.month) = p.month
), n AS (
  SELECT *, CAST(inflow - outflow AS DECIMAL(18,2)) AS net FROM m
), t AS (
  SELECT *, CAST(round_even(greatest(net, 0) * 0.21, 2) AS DECIMAL(18,2)) AS tax FROM n
)
SELECT month, inflow, outflow, net, tax,
       CAST(sum(net - tax) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance,
       CAST(sum(tax) OVER (PARTITION BY year(month), quarter(month) ORDER BY month ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(18,2)) AS tax_quarter_to_date
FROM t
