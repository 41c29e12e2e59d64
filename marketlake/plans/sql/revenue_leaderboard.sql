WITH d AS (SELECT * FROM catering_orders WHERE status = 'delivered'),
t AS (SELECT account_id, CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM d GROUP BY 1),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, account_id) AS INTEGER) AS rank FROM t QUALIFY rank <= 20),
m AS (SELECT account_id, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(total) AS DECIMAL(18,2)) AS amount
      FROM d GROUP BY 1, 2)
SELECT top.rank, top.account_id, top.revenue, list({'month': m.month, 'amount': m.amount} ORDER BY m.month) AS monthly
FROM top JOIN m USING (account_id) GROUP BY top.rank, top.account_id, top.revenue
