SELECT DISTINCT event_id, user_id, session_id, event_name, event_timestamp, received_at, platform, screen_name, properties
FROM app_events
