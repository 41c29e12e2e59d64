SELECT account_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS amount
FROM catering_orders WHERE status = 'delivered' GROUP BY 1, 2
