WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (SELECT date_trunc('hour', created_at) AS hour, count(*) AS actual FROM cur GROUP BY 1),
g AS (SELECT h AS hour FROM range((SELECT min(hour) FROM c), (SELECT max(hour) FROM c) + INTERVAL 1 MINUTE, INTERVAL 1 HOUR) r(h)),
f AS (SELECT g.hour, coalesce(c.actual, 0) AS actual FROM g LEFT JOIN c USING (hour)),
s AS (
  SELECT f.hour, f.actual, CAST(count(p.actual) AS INTEGER) AS n, avg(p.actual) AS mean,
         CASE WHEN count(p.actual) >= 2 THEN stddev_samp(p.actual) END AS sd
  FROM f LEFT JOIN f p ON p.hour IN (f.hour - INTERVAL 7 DAY, f.hour - INTERVAL 14 DAY, f.hour - INTERVAL 21 DAY,
                                     f.hour - INTERVAL 28 DAY, f.hour - INTERVAL 35 DAY, f.hour - INTERVAL 42 DAY,
                                     f.hour - INTERVAL 49 DAY, f.hour - INTERVAL 56 DAY)
  GROUP BY f.hour, f.actual
)
SELECT hour, actual, n, mean, sd, mean - 1.96 * sd AS lower, mean + 1.96 * sd AS upper,
       coalesce(actual < mean - 1.96 * sd OR actual > mean + 1.96 * sd, false) AS anomaly
FROM s
