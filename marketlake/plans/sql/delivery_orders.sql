SELECT o.order_id, l.driver_id, l.started_at AS offered_at, o.zone_id, o.created_at AS ordered_at
FROM zone_log l JOIN (SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1) o USING (order_id)
WHERE kind = 'offer' AND outcome = 'accepted'
