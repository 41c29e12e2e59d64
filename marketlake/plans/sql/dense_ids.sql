SELECT row_number() OVER (ORDER BY order_id, order_item_id, product_id, quantity, unit_price, total_price) AS line_no,
       order_item_id, order_id, product_id, quantity, unit_price, total_price
FROM order_lines
