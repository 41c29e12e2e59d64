WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT DISTINCT user_id, 'app' AS kind, event_id AS ref_id, event_timestamp AS "at", event_name AS name, 0 AS k FROM app_events
  UNION ALL SELECT user_id, 'order', order_id, created_at, 'order_' || status, 1 FROM cur
  UNION ALL SELECT user_id, 'subscription', subscription_id, started_at, 'subscription_started', 2 FROM user_subscriptions
)
SELECT row_number() OVER (ORDER BY "at", k, ref_id) AS log_id, user_id, kind, ref_id, "at", name FROM l
