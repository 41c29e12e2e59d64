WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, user_id, status, actual_delivery_mins - estimated_delivery_mins AS minutes_over,
       least((CASE WHEN status = 'refunded' THEN 0.8 ELSE 0.05 END)
             * (CASE WHEN coalesce(actual_delivery_mins - estimated_delivery_mins > 10, false) THEN 2.0 ELSE 1.0 END), 1.0)::DOUBLE
         AS ticket_risk
FROM cur WHERE status IN ('completed', 'refunded')
