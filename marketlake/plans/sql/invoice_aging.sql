WITH inv AS (
  SELECT account_id, date_trunc('month', order_date)::DATE AS month, CAST(sum(total) AS DECIMAL(18,2)) AS amount
  FROM catering_orders WHERE status = 'delivered' GROUP BY 1, 2
), d AS (
  SELECT *, least(CAST(month + INTERVAL 1 MONTH AS DATE), DATE '2026-01-01') AS issued_date FROM inv
), pay AS (
  SELECT account_id, date_trunc('month', month)::DATE AS month, date AS paid_on, amount FROM company_records
  WHERE kind = 'payment' AND date <= DATE '2026-01-01'
), s AS (
  SELECT d.*, CAST(issued_date + INTERVAL 30 DAY AS DATE) AS due_date,
         (SELECT min(p.paid_on) FROM pay p WHERE p.account_id = d.account_id AND p.month = d.month AND
            (SELECT sum(q.amount) FROM pay q WHERE q.account_id = p.account_id AND q.month = p.month AND q.paid_on <= p.paid_on) >= d.amount) AS paid_date
  FROM d
), b AS (
  SELECT *, CAST(least(floor((DATE '2026-01-01' - issued_date) / 30) * 30, 90) AS INTEGER) AS band_start FROM s WHERE paid_date IS NULL
)
SELECT band_start, CASE WHEN band_start >= 90 THEN band_start || '+' ELSE band_start || '-' || (band_start + 29) END AS band,
       count(*) AS invoices, CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(DISTINCT account_id) AS accounts
FROM b GROUP BY 1, 2
