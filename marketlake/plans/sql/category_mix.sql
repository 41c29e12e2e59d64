WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT CAST(date_trunc('month', c.created_at) AS DATE) AS month, c.total,
         coalesce(c.payment_method, 'unknown') AS pm, coalesce(r.cuisine_type, 'unknown') AS cuisine
  FROM cur c LEFT JOIN restaurants r USING (restaurant_id) WHERE c.status = 'completed'
), a AS (
  SELECT 'payment_method' AS dimension, month, pm AS category, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS amount
  FROM o GROUP BY 2, 3
  UNION ALL
  SELECT 'cuisine', month, cuisine, count(*), CAST(sum(total) AS DECIMAL(18,2)) FROM o GROUP BY 2, 3
)
SELECT dimension, month, category, orders, amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY dimension, month) AS DOUBLE) AS share
FROM a
