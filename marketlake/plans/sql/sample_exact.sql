WITH d AS (SELECT user_id, zone_id, CAST(('0x' || substr(md5('42:' || user_id), 1, 16))::UBIGINT AS DECIMAL(20,0)) AS u FROM diners)
SELECT user_id, zone_id, u FROM d
QUALIFY row_number() OVER (ORDER BY u, user_id) <= floor((SELECT count(*) FROM diners) * 0.1)
