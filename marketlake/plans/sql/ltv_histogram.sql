WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), s AS (
  SELECT d.user_id, CAST(coalesce(sum(c.total), 0) AS DECIMAL(18,2)) AS spend
  FROM diners d LEFT JOIN cur c ON c.user_id = d.user_id AND c.status = 'completed' GROUP BY d.user_id
)
SELECT CAST(floor(spend / 50.00) * 50.00 AS DECIMAL(18,2)) AS band_low, count(*) AS diners,
       CAST(sum(spend) AS DECIMAL(18,2)) AS spend
FROM s GROUP BY floor(spend / 50.00)
