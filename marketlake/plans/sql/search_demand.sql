WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_timestamp, properties FROM app_events WHERE event_name = 'search'),
v AS (SELECT *, CASE WHEN properties IS NOT NULL AND json_valid(properties) THEN properties END AS vj FROM e),
o AS (SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS js FROM v),
p AS (
  SELECT date_trunc('month', event_timestamp)::DATE AS month, json_extract_string(js, '$.query') AS q,
         TRY_CAST(json_extract(js, '$.results_count') AS BIGINT) AS results
  FROM o
), n AS (SELECT month, lower(trim(regexp_replace(q, '\s+', ' ', 'g'))) AS query, results FROM p),
c AS (
  SELECT month, query, count(*) AS searches, count(*) FILTER (WHERE results = 0) AS zero_result_searches
  FROM n WHERE query IS NOT NULL AND query <> '' GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY searches DESC, query) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, query, searches, zero_result_searches,
       zero_result_searches::DOUBLE / searches AS zero_result_share
FROM r WHERE rank <= 20
