WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), p AS (
  SELECT user_id,
         max(created_at) FILTER (WHERE status = 'completed') AS last,
         count(*) FILTER (WHERE status = 'completed' AND created_at >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY
                          AND created_at < TIMESTAMP '2026-01-01') AS recent,
         count(*) FILTER (WHERE status = 'completed' AND created_at >= TIMESTAMP '2026-01-01' - INTERVAL 180 DAY
                          AND created_at < TIMESTAMP '2026-01-01' - INTERVAL 90 DAY) AS prior,
         count(*) FILTER (WHERE status = 'refunded') AS refunds
  FROM cur GROUP BY user_id
)
SELECT d.user_id, CAST(floor((epoch(TIMESTAMP '2026-01-01 00:00:00') - epoch(p.last)) / 86400) AS INTEGER) AS days_since_last,
       coalesce(p.recent, 0) AS recent, coalesce(p.prior, 0) AS prior, coalesce(p.refunds, 0) AS refunds,
       coalesce(p.recent, 0) < coalesce(p.prior, 0) AS declining
FROM diners d LEFT JOIN p USING (user_id)
