WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), wk AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
         sum(subtotal) AS s, sum(delivery_fee) AS f, sum(tip_amount) AS t
  FROM cur WHERE status = 'completed' GROUP BY 1
)
SELECT week_start, 'b2c_commission' AS source, CAST(round_even(s * 0.20, 2) AS DECIMAL(18,2)) AS amount FROM wk
UNION ALL
SELECT week_start, 'delivery_fees', CAST(round_even(f * 0.60, 2) AS DECIMAL(18,2)) FROM wk
UNION ALL
SELECT week_start, 'tips', CAST(round_even(t, 2) AS DECIMAL(18,2)) FROM wk
