SELECT restaurant_id, zone_id, created_at FROM restaurants
WHERE is_active AND created_at <= TIMESTAMP '2025-06-30 23:59:59.999999'
