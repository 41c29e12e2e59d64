WITH weeks AS (SELECT CAST(w AS DATE) AS week_start FROM range(DATE '2024-01-01', DATE '2025-12-30', INTERVAL 7 DAY) r(w)),
pairs AS (
  SELECT w.week_start, d.user_id, CAST(('0x' || substr(md5('42:' || strftime(w.week_start, '%Y-%m-%d') || ':' || d.user_id), 1, 16))::UBIGINT AS DECIMAL(20,0)) AS u,
         count(*) OVER (PARTITION BY w.week_start) AS n
  FROM weeks w JOIN diners d ON d.created_at < CAST(w.week_start AS TIMESTAMP)
)
SELECT week_start, user_id FROM pairs
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY u, user_id) <= least(n, greatest(10, floor(n * 0.05)))
