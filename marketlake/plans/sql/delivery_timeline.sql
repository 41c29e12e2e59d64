WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), m AS (
  SELECT order_id, driver_id, created_at,
         CAST(coalesce(actual_delivery_mins, estimated_delivery_mins + 2) AS INTEGER) AS minutes
  FROM cur WHERE status = 'completed'
)
SELECT order_id, driver_id, minutes,
       created_at + INTERVAL 3 MINUTE AS assigned_at,
       created_at + to_minutes(CAST(floor(minutes * 0.4) AS BIGINT)) AS picked_up_at,
       created_at + to_minutes(CAST(minutes AS BIGINT)) AS delivered_at
FROM m
