SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users
FROM app_events GROUP BY 1
