WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), p AS (
  SELECT restaurant_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n
  FROM cur WHERE status = 'completed' GROUP BY 1, 2
), span AS (SELECT restaurant_id, min(month) AS lo, max(month) AS hi FROM p GROUP BY 1),
g AS (SELECT s.restaurant_id, CAST(m AS DATE) AS month FROM span s, range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m)),
f AS (
  SELECT g.restaurant_id, g.month, coalesce(p.n, 0) AS n,
         row_number() OVER (PARTITION BY g.restaurant_id ORDER BY g.month) - 1 AS idx
  FROM g LEFT JOIN p USING (restaurant_id, month)
), pk AS (
  SELECT restaurant_id, month AS peak_month, n AS peak_orders, idx AS pidx FROM f
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY n DESC, month) = 1
), last AS (
  SELECT restaurant_id, n AS last_orders, idx AS lidx FROM f
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY month DESC) = 1
), sl AS (
  SELECT f.restaurant_id, regr_slope(f.n, f.idx) AS slope, count(*) AS m FROM f JOIN pk USING (restaurant_id)
  WHERE f.idx >= pk.pidx GROUP BY 1
)
SELECT pk.restaurant_id, pk.peak_month, pk.peak_orders, last.last_orders,
       1 - last.last_orders::DOUBLE / pk.peak_orders AS drop, CASE WHEN sl.m >= 2 THEN sl.slope END AS slope
FROM pk JOIN last USING (restaurant_id) JOIN sl USING (restaurant_id)
WHERE last.lidx - pk.pidx >= 3 AND 1 - last.last_orders::DOUBLE / pk.peak_orders >= 0.5
