WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), o AS (SELECT *, CASE WHEN promo_code_id IS NOT NULL THEN 'yes' ELSE 'no' END AS promo FROM cur)
SELECT 'promo' AS dimension, promo AS value, count(*) AS orders, count(DISTINCT user_id) AS diners,
       CAST(avg(total) FILTER (WHERE status = 'completed') AS DECIMAL(18,6)) AS aov,
       (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*) AS completion_rate
FROM o GROUP BY promo
UNION ALL
SELECT 'platform', platform, count(*), count(DISTINCT user_id),
       CAST(avg(total) FILTER (WHERE status = 'completed') AS DECIMAL(18,6)),
       (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*)
FROM o GROUP BY platform
UNION ALL
SELECT 'all', 'all', count(*), count(DISTINCT user_id),
       CAST(avg(total) FILTER (WHERE status = 'completed') AS DECIMAL(18,6)),
       (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*)
FROM o
