WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), stats AS (
  SELECT user_id, count(*) AS n, count(*) FILTER (WHERE status = 'refunded') AS r FROM cur GROUP BY 1
), d AS (
  SELECT d.user_id, d.zone_id, d.created_at AS signup_at, coalesce(s.n, 0) AS n, coalesce(s.r, 0) AS r
  FROM diners d LEFT JOIN stats s USING (user_id)
), overall AS (SELECT sum(r)::DOUBLE / sum(n) AS o FROM d),
w AS (
  SELECT *, count(*) OVER win AS signups, sum(n) OVER win AS orders, sum(r) OVER win AS refunds,
         min(signup_at) OVER win AS window_start
  FROM d WINDOW win AS (PARTITION BY zone_id ORDER BY signup_at
                        RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND CURRENT ROW)
), f AS (
  SELECT w.*, refunds::DOUBLE / orders AS refund_rate, overall.o AS overall_rate
  FROM w, overall
  WHERE signups >= 5 AND refunds > 0 AND refunds::DOUBLE / orders >= 3 * overall.o
), g AS (
  SELECT *, CASE WHEN lag(signup_at) OVER z IS NULL OR signup_at - lag(signup_at) OVER z >= INTERVAL 48 HOURS
                 THEN 1 ELSE 0 END AS new
  FROM f WINDOW z AS (PARTITION BY zone_id ORDER BY signup_at, user_id)
), c AS (
  SELECT *, sum(new) OVER (PARTITION BY zone_id ORDER BY signup_at, user_id ROWS UNBOUNDED PRECEDING) AS cl FROM g
)
SELECT zone_id, min(window_start) AS cluster_start, max(signup_at) AS cluster_end, max(signups) AS peak_signups,
       max(refund_rate) AS peak_refund_rate, first(overall_rate) AS overall_rate,
       max(refund_rate) / first(overall_rate) AS lift
FROM c GROUP BY zone_id, cl
