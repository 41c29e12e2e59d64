WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (
  SELECT order_id, product_id, quantity FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1
), b AS (
  SELECT DISTINCT order_id, product_id FROM lines WHERE quantity > 0 AND order_id IN (SELECT order_id FROM cur WHERE status = 'completed')
), n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1), t AS (SELECT count(DISTINCT order_id) AS total FROM b
), p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, together, together::DOUBLE / total AS support, together::DOUBLE / na.n AS confidence_ab,
       together::DOUBLE / nb.n AS confidence_ba, together::DOUBLE * total / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b, t
