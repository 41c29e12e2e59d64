WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), v AS (SELECT zone_id, actual_delivery_mins AS v FROM cur WHERE status = 'completed' AND actual_delivery_mins IS NOT NULL),
q AS (
  SELECT zone_id, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY 1
)
SELECT q.zone_id, q.n, q.q1, q.median, q.q3,
       CAST(min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS INTEGER) AS lower_whisker,
       CAST(max(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS INTEGER) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (zone_id) GROUP BY q.zone_id, q.n, q.q1, q.median, q.q3
