WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(floor(d.lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(d.lng / 0.01) AS BIGINT) AS cell_lng, count(*) AS orders,
       avg(c.actual_delivery_mins) AS mean_minutes
FROM cur c JOIN diners d USING (user_id) WHERE c.status = 'completed' GROUP BY 1, 2
