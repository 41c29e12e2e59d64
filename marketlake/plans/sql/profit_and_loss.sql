WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT date_trunc('month', created_at)::DATE AS month,
         coalesce(round(sum(subtotal) FILTER (WHERE status = 'completed') * 0.20
                        + sum(delivery_fee) FILTER (WHERE status = 'completed') * 0.60, 2), 0) AS consumer_revenue,
         coalesce(round(sum(discount_amount) FILTER (WHERE status = 'completed'), 2), 0) AS discounts
  FROM cur GROUP BY 1
), b AS (
  SELECT date_trunc('month', order_date)::DATE AS month, round(sum(total) * 0.20, 2) AS business_revenue
  FROM catering_orders WHERE status = 'delivered' GROUP BY 1
), x AS (
  SELECT date_trunc('month', date)::DATE AS month, round_even(sum(amount), 2) AS opex FROM company_records WHERE kind = 'expense' GROUP BY 1
), j AS (
  SELECT coalesce(c.month, b.month, x.month) AS month, coalesce(opex, 0) AS o, coalesce(consumer_revenue, 0) AS cr, coalesce(business_revenue, 0) AS br,
         coalesce(discounts, 0) AS d
  FROM c FULL OUTER JOIN b ON c.month = b.month FULL OUTER JOIN x ON coalesce(c.month, b.month) = x.month
)
SELECT month, CAST(cr AS DECIMAL(18,2)) AS consumer_revenue, CAST(br AS DECIMAL(18,2)) AS business_revenue,
       CAST(cr + br AS DECIMAL(18,2)) AS revenue, CAST(d AS DECIMAL(18,2)) AS cost_of_goods,
       CAST(cr + br - d AS DECIMAL(18,2)) AS gross_profit,
       CASE WHEN cr + br = 0 THEN NULL ELSE (cr + br - d)::DOUBLE / (cr + br)::DOUBLE END AS gross_margin,
       CAST(o AS DECIMAL(18,2)) AS operating_expenses, CAST(cr + br - d - o AS DECIMAL(18,2)) AS operating_income
FROM j
