WITH d AS (SELECT user_id, CAST(('0x' || substr(md5('42:' || user_id), 1, 16))::UBIGINT AS DECIMAL(20,0)) / 18446744073709551616.0 AS x FROM diners)
SELECT user_id, CASE WHEN x < 0.35 THEN 'organic' WHEN x < 0.50 THEN 'referral' WHEN x < 0.75 THEN 'google'
                     WHEN x < 0.92 THEN 'meta' ELSE 'tiktok' END AS label
FROM d
