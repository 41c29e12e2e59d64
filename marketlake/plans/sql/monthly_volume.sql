WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), m AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders FROM cur GROUP BY 1)
SELECT month, orders,
       (SELECT orders FROM m ORDER BY month LIMIT 1) AS first_month_orders,
       (SELECT orders FROM m ORDER BY month DESC LIMIT 1) AS last_month_orders,
       (SELECT count(*) FROM m) AS months
FROM m
