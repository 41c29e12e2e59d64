SELECT order_id, list(product_id ORDER BY order_item_id) AS product_ids, CAST(count(*) AS INTEGER) AS lines
FROM order_lines GROUP BY order_id
