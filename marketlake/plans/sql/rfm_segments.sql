WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), p AS (
  SELECT user_id, CAST(floor((epoch(TIMESTAMP '2026-01-01 00:00:00') - epoch(max(created_at))) / 86400) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(total) AS DECIMAL(18,2)) AS monetary
  FROM cur WHERE status = 'completed' GROUP BY user_id
), q AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, user_id) AS INTEGER) AS r,
            CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f,
            CAST(ntile(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS m
  FROM p
)
SELECT user_id, recency_days, frequency, monetary, r, f, m,
       CASE WHEN r >= 4 AND f >= 4 THEN 'champion' WHEN f >= 4 THEN 'loyal' WHEN r = 5 AND f <= 2 THEN 'new'
            WHEN r <= 2 AND f >= 3 THEN 'at_risk' WHEN r = 1 THEN 'lost' ELSE 'regular' END AS segment
FROM q
