WITH RECURSIVE e AS (
  SELECT d.user_id, p.user_id AS parent FROM diners d LEFT JOIN diners p ON p.user_id = d.referred_by_user_id
), up AS (
  SELECT user_id, user_id AS node, 0 AS dist, parent FROM e
  UNION ALL
  SELECT up.user_id, e.user_id, up.dist + 1, e.parent FROM up JOIN e ON e.user_id = up.parent
  WHERE up.dist < 100000
), roots AS (SELECT user_id, node AS root_user_id, dist AS depth FROM up WHERE parent IS NULL),
desc_ AS (SELECT node AS user_id, count(*) - 1 AS descendants FROM up WHERE parent IS NULL OR true GROUP BY node),
direct AS (SELECT parent AS user_id, count(*) AS direct FROM e WHERE parent IS NOT NULL GROUP BY parent)
SELECT e.user_id, r.root_user_id, CAST(r.depth AS INTEGER) AS depth, coalesce(d.direct, 0) AS direct,
       coalesce(x.descendants, 0) AS descendants
FROM e LEFT JOIN roots r USING (user_id) LEFT JOIN direct d USING (user_id) LEFT JOIN desc_ x USING (user_id)
