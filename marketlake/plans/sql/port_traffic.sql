WITH d AS (
  SELECT page, fetched_at, doc_id, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM feed_docs WHERE source = 'port_transits'
), newest AS (
  SELECT b FROM d WHERE json_array_length(b, '$.features') > 0
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, doc_id DESC) = 1
), f AS (SELECT unnest(from_json(b->'features', '["JSON"]'))->'attributes' AS a FROM newest
), k AS (SELECT a, unnest(json_keys(a)) AS key FROM f
), c AS (
  SELECT a->>'portname' AS portname, (a->>'year')::BIGINT AS year, substr(key, 14) AS vessel_type, (a->>key)::BIGINT AS vessels,
         (a->>('capacity_' || substr(key, 14) || '_dwt'))::DOUBLE AS capacity
  FROM k WHERE key LIKE 'vessel\_count\__%' ESCAPE '\'
), t AS (
  SELECT portname, year, vessel_type, count(*) AS reports, sum(vessels)::BIGINT AS vessels, sum(capacity) AS capacity_dwt
  FROM c WHERE vessels IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, vessels::DOUBLE / nullif(sum(vessels) OVER (PARTITION BY portname, year), 0)::DOUBLE AS share FROM t
