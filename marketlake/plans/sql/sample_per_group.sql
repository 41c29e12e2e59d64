WITH p AS (
  SELECT restaurant_id, product_id, is_available, bool_or(is_available) OVER (PARTITION BY restaurant_id) AS has_avail,
         CAST(('0x' || substr(md5('42:' || product_id), 1, 16))::UBIGINT AS DECIMAL(20,0)) AS u
  FROM menu_products
)
SELECT restaurant_id, product_id,
       CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY CASE WHEN has_avail THEN u ELSE 0 END, product_id) AS INTEGER) AS pick
FROM p WHERE is_available OR NOT has_avail
QUALIFY pick <= 3
