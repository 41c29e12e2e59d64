WITH e AS (SELECT DISTINCT event_id, user_id, event_name, event_timestamp FROM app_events),
g AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'checkout_completed') AS checkouts
FROM s GROUP BY user_id, sid
