WITH d AS (SELECT user_id, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:' || user_id), 1, 16))::UBIGINT AS DECIMAL(20,0)), user_id) AS pos,
                  count(*) OVER () AS n FROM diners)
SELECT user_id, CASE WHEN pos <= floor(n * 0.1) THEN 'treatment_a'
                     WHEN pos <= 2 * floor(n * 0.1) THEN 'treatment_b' ELSE 'control' END AS label
FROM d
