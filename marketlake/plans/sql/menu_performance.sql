WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), l AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
j AS (
  SELECT c.restaurant_id, coalesce(m.category, 'unknown') AS category, l.product_id, l.quantity, l.total_price
  FROM l JOIN cur c ON c.order_id = l.order_id AND c.status = 'completed'
  LEFT JOIN menu_products m ON m.product_id = l.product_id
), per AS (
  SELECT restaurant_id, category, count(DISTINCT product_id) AS products_sold, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
  FROM j GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY restaurant_id) = 0 THEN NULL
               ELSE revenue::DOUBLE / sum(revenue) OVER (PARTITION BY restaurant_id) END AS revenue_share
FROM per
