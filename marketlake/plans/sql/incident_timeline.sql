WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), e AS (
  SELECT created_at + to_minutes(actual_delivery_mins) AS "at", 'late_delivery' AS kind, order_id, user_id, zone_id,
         printf('%d minutes late', actual_delivery_mins - estimated_delivery_mins) AS detail
  FROM cur WHERE status = 'completed' AND actual_delivery_mins - estimated_delivery_mins > 10
  UNION ALL
  SELECT updated_at, 'refund', order_id, user_id, zone_id, 'refunded ' || CAST(total AS VARCHAR) FROM cur WHERE status = 'refunded'
  UNION ALL
  SELECT t.created_at, 'complaint', t.order_id, t.user_id, c.zone_id, type FROM customer_contacts t LEFT JOIN cur c USING (order_id) WHERE kind = 'ticket'
)
SELECT e.* REPLACE (coalesce(e.zone_id, d.zone_id) AS zone_id), d.lat, d.lng FROM e LEFT JOIN diners d USING (user_id)
