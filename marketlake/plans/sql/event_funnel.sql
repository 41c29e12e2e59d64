WITH e AS (
  SELECT session_id, string_agg(CASE event_name WHEN 'app_open' THEN 'a' WHEN 'restaurant_view' THEN 'b'
                                    WHEN 'checkout_started' THEN 'c' WHEN 'checkout_completed' THEN 'd' ELSE 'x' END, ''
                                ORDER BY event_timestamp, event_id) AS s
  FROM (SELECT DISTINCT * FROM app_events) WHERE session_id IS NOT NULL GROUP BY session_id
), c AS (
  SELECT count(*) FILTER (WHERE regexp_matches(s, 'a')) AS s1, count(*) FILTER (WHERE regexp_matches(s, 'a.*b')) AS s2,
         count(*) FILTER (WHERE regexp_matches(s, 'a.*b.*c')) AS s3, count(*) FILTER (WHERE regexp_matches(s, 'a.*b.*c.*d')) AS s4
  FROM e
)
SELECT 'app_open' AS step, 1 AS step_no, s1 AS sessions, CASE WHEN s1 = 0 THEN NULL ELSE s1::DOUBLE / s1 END AS rate FROM c
UNION ALL SELECT 'restaurant_view', 2, s2, CASE WHEN s1 = 0 THEN NULL ELSE s2::DOUBLE / s1 END FROM c
UNION ALL SELECT 'checkout_started', 3, s3, CASE WHEN s1 = 0 THEN NULL ELSE s3::DOUBLE / s1 END FROM c
UNION ALL SELECT 'checkout_completed', 4, s4, CASE WHEN s1 = 0 THEN NULL ELSE s4::DOUBLE / s1 END FROM c
