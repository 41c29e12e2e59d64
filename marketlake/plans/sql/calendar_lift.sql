WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), p AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS orders FROM cur GROUP BY 1),
g AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) FROM p), (SELECT max(day) FROM p) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
daily AS (SELECT g.day, coalesce(p.orders, 0) AS orders FROM g LEFT JOIN p USING (day)),
hol AS (SELECT CAST(h AS DATE) AS day FROM (VALUES ('2024-01-01'), ('2024-07-04'), ('2024-11-28'), ('2024-12-25'),
        ('2025-01-01'), ('2025-07-04'), ('2025-11-27'), ('2025-12-25')) v(h)),
hr AS (
  SELECT h.day, d.orders::DOUBLE AS holiday_orders,
         (SELECT avg(x.orders) FROM daily x WHERE x.day IN (h.day - 7, h.day - 14, h.day - 21, h.day + 7, h.day + 14, h.day + 21)) AS baseline
  FROM hol h JOIN daily d USING (day)
), wk AS (
  SELECT avg(orders) FILTER (WHERE isodow(day) IN (5, 6, 7)) AS holiday_orders,
         avg(orders) FILTER (WHERE isodow(day) NOT IN (5, 6, 7)) AS baseline FROM daily
)
SELECT 'holiday' AS kind, day, holiday_orders, baseline, CASE WHEN baseline <> 0 THEN holiday_orders / baseline END AS lift FROM hr
UNION ALL
SELECT 'weekend', NULL, holiday_orders, baseline, CASE WHEN baseline <> 0 THEN holiday_orders / baseline END FROM wk
