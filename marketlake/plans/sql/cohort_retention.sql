WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), d AS (
  SELECT user_id, created_at AS signup, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week FROM diners
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM d GROUP BY 1),
act AS (
  SELECT d.cohort_week, CAST((CAST(date_trunc('week', c.created_at) AS DATE) - d.cohort_week) / 7 AS INTEGER) AS week_no,
         count(DISTINCT c.user_id) AS active
  FROM cur c JOIN d USING (user_id)
  WHERE c.status = 'completed' AND c.created_at >= d.signup
  GROUP BY 1, 2
)
SELECT s.cohort_week, CAST(w AS INTEGER) AS week_no, s.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0)::DOUBLE / s.cohort_size AS rate
FROM sizes s CROSS JOIN range(0, 13) r(w) LEFT JOIN act a ON a.cohort_week = s.cohort_week AND a.week_no = w
