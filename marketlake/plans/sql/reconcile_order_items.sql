WITH cur AS (
  SELECT order_id, subtotal, restaurant_id FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), l AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
agg AS (
  SELECT l.order_id, sum(l.total_price) AS ls,
         count(*) FILTER (WHERE p.restaurant_id IS NOT NULL AND c.restaurant_id IS NOT NULL
                          AND p.restaurant_id <> c.restaurant_id) AS foreign_lines
  FROM l LEFT JOIN menu_products p USING (product_id) LEFT JOIN cur c USING (order_id)
  GROUP BY l.order_id
), j AS (
  SELECT coalesce(c.order_id, a.order_id) AS order_id, c.subtotal, c.order_id IS NOT NULL AS has_order,
         CAST(coalesce(a.ls, 0) AS DECIMAL(18,2)) AS lines_subtotal, coalesce(a.foreign_lines, 0)::BIGINT AS foreign_lines
  FROM cur c FULL OUTER JOIN agg a USING (order_id)
)
SELECT order_id, subtotal, lines_subtotal, foreign_lines,
       CASE WHEN NOT has_order THEN 'orphan_lines' WHEN subtotal <> lines_subtotal THEN 'subtotal_mismatch'
            WHEN foreign_lines > 0 THEN 'foreign_product' END AS issue
FROM j
WHERE NOT has_order OR subtotal <> lines_subtotal OR foreign_lines > 0
