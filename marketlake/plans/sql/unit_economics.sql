WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), m AS (
  SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS orders,
         round(sum(subtotal), 2) AS gross_subtotal,
         round(sum(subtotal) * 0.20 + sum(delivery_fee) * 0.60, 2) AS revenue,
         round(sum(discount_amount), 2) AS discounts
  FROM cur WHERE status = 'completed' GROUP BY 1
)
SELECT month, orders, gross_subtotal::DOUBLE / orders AS average_order_value, revenue::DOUBLE / orders AS revenue_per_order,
       discounts::DOUBLE / orders AS cost_per_order, (revenue - discounts)::DOUBLE / orders AS contribution_per_order,
       CASE WHEN revenue = 0 THEN NULL ELSE (revenue - discounts)::DOUBLE / revenue::DOUBLE END AS gross_margin
FROM m
