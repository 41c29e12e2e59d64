WITH s AS (
  SELECT session_id, count(DISTINCT screen_name) AS screens,
         floor((epoch(max(event_timestamp)) - epoch(min(event_timestamp))) / 60) AS minutes
  FROM app_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT screens, count(*) AS sessions, avg(minutes) AS mean_minutes FROM s GROUP BY screens
