WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, CAST(actual_delivery_mins - estimated_delivery_mins AS INTEGER) AS minutes_over,
       CASE WHEN actual_delivery_mins IS NULL THEN NULL
            WHEN actual_delivery_mins - estimated_delivery_mins <= 0 THEN 'on_time'
            WHEN actual_delivery_mins - estimated_delivery_mins <= 5 THEN 'slightly_late'
            ELSE 'late' END AS lateness,
       coalesce(actual_delivery_mins - estimated_delivery_mins > 10, false) AS severe
FROM cur WHERE status = 'completed'
