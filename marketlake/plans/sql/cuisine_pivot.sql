SELECT account_id,
  count(*) FILTER (WHERE cuisine_type = 'mexican') AS mexican, count(*) FILTER (WHERE cuisine_type = 'italian') AS italian,
  count(*) FILTER (WHERE cuisine_type = 'japanese') AS japanese, count(*) FILTER (WHERE cuisine_type = 'chinese') AS chinese,
  count(*) FILTER (WHERE cuisine_type = 'indian') AS indian, count(*) FILTER (WHERE cuisine_type = 'american') AS american,
  count(*) FILTER (WHERE cuisine_type = 'thai') AS thai, count(*) FILTER (WHERE cuisine_type = 'mediterranean') AS mediterranean,
  count(*) FILTER (WHERE cuisine_type = 'korean') AS korean, count(*) FILTER (WHERE cuisine_type = 'vegan') AS vegan,
  count(*) FILTER (WHERE cuisine_type IS NULL OR cuisine_type NOT IN ('mexican', 'italian', 'japanese', 'chinese', 'indian',
    'american', 'thai', 'mediterranean', 'korean', 'vegan')) AS other_or_unknown
FROM catering_orders GROUP BY account_id
