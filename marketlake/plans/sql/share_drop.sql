WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), o AS (SELECT CAST(created_at AS DATE) AS day, payment_method AS pm FROM cur WHERE payment_method IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT CAST(min(created_at) AS DATE) FROM cur),
                                                  (SELECT CAST(max(created_at) AS DATE) FROM cur) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
g AS (SELECT m.pm, days.day FROM (SELECT DISTINCT pm FROM o) m CROSS JOIN days),
per AS (SELECT day, pm, count(*) AS n FROM o GROUP BY 1, 2),
tot AS (SELECT day, count(*) AS t FROM o GROUP BY 1),
s AS (
  SELECT g.pm, g.day, CASE WHEN tot.t IS NULL OR tot.t = 0 THEN 0.0 ELSE coalesce(per.n, 0)::DOUBLE / tot.t END AS share
  FROM g LEFT JOIN per USING (day, pm) LEFT JOIN tot USING (day)
), b AS (
  SELECT *, CASE WHEN count(share) OVER w >= 28 THEN avg(share) OVER w END AS baseline
  FROM s WINDOW w AS (PARTITION BY pm ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), d AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY pm ORDER BY day) AS INTEGER) AS isl FROM b WHERE share < 0.5 * baseline
)
SELECT pm AS payment_method, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
       avg(share) AS mean_share, avg(baseline) AS mean_baseline
FROM d GROUP BY pm, isl
