SELECT 'food_orders' AS "table", 'created_at' AS earlier, 'updated_at' AS later,
       count(*) FILTER (WHERE created_at IS NOT NULL AND updated_at IS NOT NULL) AS checked,
       count(*) FILTER (WHERE updated_at < created_at) AS violations FROM food_orders
UNION ALL SELECT 'app_events', 'event_timestamp', 'received_at',
       count(*) FILTER (WHERE event_timestamp IS NOT NULL AND received_at IS NOT NULL),
       count(*) FILTER (WHERE received_at < event_timestamp) FROM app_events
UNION ALL SELECT 'user_subscriptions', 'started_at', 'ended_at',
       count(*) FILTER (WHERE started_at IS NOT NULL AND ended_at IS NOT NULL),
       count(*) FILTER (WHERE ended_at < started_at) FROM user_subscriptions
UNION ALL SELECT 'promo_codes', 'valid_from', 'valid_until',
       count(*) FILTER (WHERE valid_from IS NOT NULL AND valid_until IS NOT NULL),
       count(*) FILTER (WHERE valid_until < valid_from) FROM promo_codes
