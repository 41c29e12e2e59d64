WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), seg AS (
  SELECT 'consumer' AS segment, CAST(date_trunc('month', created_at) AS DATE) AS month,
         round_even(sum(subtotal) * 0.20 + sum(delivery_fee) * 0.60, 2) AS revenue
  FROM cur WHERE status = 'completed' GROUP BY 2
  UNION ALL
  SELECT 'business', CAST(date_trunc('month', order_date) AS DATE), round_even(sum(total) * 0.20, 2)
  FROM catering_orders WHERE status = 'delivered' GROUP BY 2
), grid AS (
  SELECT s.segment, CAST(m AS DATE) AS month
  FROM (SELECT min(month) lo, max(month) hi FROM seg) b,
       range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m),
       (VALUES ('consumer'), ('business')) s(segment)
), filled AS (
  SELECT g.segment, g.month, CAST(coalesce(seg.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM grid g LEFT JOIN seg USING (segment, month)
)
SELECT segment, month, revenue,
       CASE WHEN lag(revenue) OVER (PARTITION BY segment ORDER BY month) IS NULL
              OR lag(revenue) OVER (PARTITION BY segment ORDER BY month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (PARTITION BY segment ORDER BY month) AS DOUBLE) - 1 END AS growth
FROM filled
