SELECT account_id, count(*) AS orders, count(DISTINCT date_trunc('month', order_date)) AS active_months,
       count(*)::DOUBLE / count(DISTINCT date_trunc('month', order_date)) AS orders_per_month,
       CAST(avg(total) AS DECIMAL(18,6)) AS aov, CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
       avg(headcount) AS mean_headcount
FROM catering_orders WHERE status = 'delivered' GROUP BY account_id
