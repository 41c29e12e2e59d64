WITH a AS (SELECT account_id, count(*) AS n FROM catering_orders WHERE status = 'delivered' GROUP BY 1)
SELECT count(*) AS accounts, count(*) FILTER (WHERE n >= 2) AS repeat_accounts,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) END AS rate
FROM a
