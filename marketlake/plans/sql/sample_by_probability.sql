WITH RECURSIVE cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), p AS (
  SELECT order_id, status, CASE WHEN status = 'refunded' THEN 0.8 ELSE 0.05 END::DOUBLE AS p,
         CAST(('0x' || substr(md5('42:' || order_id), 1, 16))::UBIGINT AS DECIMAL(20,0)) AS u
  FROM cur
)
SELECT order_id, status, p FROM p WHERE u / 18446744073709551616.0 < p
