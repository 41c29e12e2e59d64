WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_name, properties FROM app_events),
v AS (SELECT *, properties IS NOT NULL AND json_valid(properties) AS valid FROM e),
w AS (SELECT *, CASE WHEN valid THEN properties END AS vj FROM v),
p AS (SELECT *, coalesce(json_type(vj) = 'OBJECT', false) AS obj, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS js FROM w)
SELECT event_id, event_name, properties IS NULL OR obj AS parsable,
       CASE WHEN obj THEN json_extract_string(js, '$.query') END AS query,
       CASE WHEN obj THEN TRY_CAST(json_extract(js, '$.results_count') AS BIGINT) END AS results_count,
       CASE WHEN obj THEN TRY_CAST(json_extract(js, '$.restaurant_id') AS BIGINT) END AS restaurant_id,
       CASE WHEN obj THEN TRY_CAST(json_extract(js, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN obj THEN TRY_CAST(json_extract(js, '$.quantity') AS BIGINT) END AS quantity,
       CASE WHEN obj THEN TRY_CAST(json_extract(js, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN obj THEN json_extract_string(js, '$.reason') END AS reason,
       CASE WHEN obj THEN json_extract_string(js, '$.code') END AS code
FROM p
