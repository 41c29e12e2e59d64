WITH e AS (SELECT DISTINCT event_id, user_id, event_timestamp FROM app_events),
g AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
), t AS (
  SELECT *, min(event_timestamp) OVER (PARTITION BY user_id, sid) AS session_start,
         row_number() OVER (PARTITION BY user_id, sid ORDER BY event_timestamp, event_id) AS seq FROM s
)
SELECT event_id, user_id, session_start,
       substr(md5(CAST(user_id AS VARCHAR) || '_' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%f')), 1, 16) AS session_key,
       CAST(seq AS INTEGER) AS seq
FROM t
