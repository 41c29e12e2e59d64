SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, 'b2b_catering' AS source,
       CAST(round_even(sum(total) * 0.20, 2) AS DECIMAL(18,2)) AS amount
FROM catering_orders WHERE status = 'delivered' GROUP BY 1
