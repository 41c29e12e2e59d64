WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), per AS (
  SELECT restaurant_id, count(*) AS orders, count(*) FILTER (WHERE status = 'cancelled') AS c,
         count(*) FILTER (WHERE status = 'refunded') AS rf, count(*) FILTER (WHERE status = 'completed') AS completed,
         sum(subtotal) FILTER (WHERE status = 'completed') AS sub,
         avg(actual_delivery_mins) FILTER (WHERE status = 'completed') AS mean_delivery_mins,
         count(*) FILTER (WHERE status = 'completed' AND actual_delivery_mins IS NOT NULL
                          AND actual_delivery_mins > estimated_delivery_mins) AS late,
         count(*) FILTER (WHERE status = 'completed' AND actual_delivery_mins IS NOT NULL) AS timed
  FROM cur GROUP BY 1
)
SELECT r.restaurant_id, r.zone_id, r.cuisine_type, r.rating, r.is_active, coalesce(p.orders, 0) AS orders,
       coalesce(p.completed, 0) AS completed,
       CASE WHEN coalesce(p.orders, 0) = 0 THEN NULL ELSE p.c::DOUBLE / p.orders END AS cancelled_share,
       CASE WHEN coalesce(p.orders, 0) = 0 THEN NULL ELSE p.rf::DOUBLE / p.orders END AS refunded_share,
       CAST(coalesce(p.sub, 0) AS DECIMAL(18,2)) AS completed_subtotal,
       CAST(round_even(CAST(coalesce(p.sub, 0) AS DECIMAL(18,2)) * 0.20, 2) AS DECIMAL(18,2)) AS commission,
       p.mean_delivery_mins,
       CASE WHEN coalesce(p.timed, 0) = 0 THEN NULL ELSE p.late::DOUBLE / p.timed END AS late_share
FROM restaurants r LEFT JOIN per p USING (restaurant_id)
