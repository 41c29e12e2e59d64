WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT count(*) FILTER (WHERE restaurant_id IN (3, 4) AND CAST(created_at AS DATE) BETWEEN DATE '2024-11-29' AND DATE '2025-02-28') AS treated_before,
         count(*) FILTER (WHERE restaurant_id IN (3, 4) AND CAST(created_at AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31') AS treated_during,
         count(*) FILTER (WHERE restaurant_id NOT IN (3, 4) AND CAST(created_at AS DATE) BETWEEN DATE '2024-11-29' AND DATE '2025-02-28') AS control_before,
         count(*) FILTER (WHERE restaurant_id NOT IN (3, 4) AND CAST(created_at AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31') AS control_during
  FROM cur WHERE status = 'completed'
)
SELECT *, CASE WHEN control_before <> 0 THEN (treated_during - treated_before)
          - (control_during - control_before) * treated_before::DOUBLE / control_before END AS effect
FROM c
