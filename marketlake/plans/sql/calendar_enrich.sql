WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id,
       CAST(greatest(1, (year(created_at) - 2024) * 12 + month(created_at)) AS INTEGER) AS month_no,
       CAST(date_trunc('week', created_at) AS DATE) AS week_start,
       CAST(quarter(created_at) AS INTEGER) AS quarter,
       isodow(created_at) IN (5, 6, 7) AS weekend,
       CASE WHEN month(created_at) IN (12, 1, 2) THEN 'winter' WHEN month(created_at) IN (3, 4, 5) THEN 'spring'
            WHEN month(created_at) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season,
       CAST(created_at AS DATE) IN ('2024-01-01', '2024-07-04', '2024-11-28', '2024-12-25',
                                    '2025-01-01', '2025-07-04', '2025-11-27', '2025-12-25') AS holiday,
       strftime(created_at, '%Y-%m-%d') AS day
FROM cur
