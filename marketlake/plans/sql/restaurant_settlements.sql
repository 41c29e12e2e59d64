WITH RECURSIVE v AS (
  SELECT order_id, restaurant_id, updated_at, CASE WHEN status = 'completed' THEN round(subtotal * 0.8, 2) ELSE 0 END::DECIMAL(18,2) AS worth
  FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id, updated_at) = 1
), weeks AS (
  SELECT unnest(generate_series(date_trunc('week', min(updated_at)), date_trunc('week', max(updated_at)), INTERVAL 7 DAY))::DATE AS week FROM v
), state AS (  -- what each order is worth at the end of each week
  SELECT order_id, week, arg_max(restaurant_id, updated_at) AS restaurant_id, arg_max(worth, updated_at) AS worth
  FROM v JOIN weeks ON updated_at < week + INTERVAL 7 DAY GROUP BY order_id, week
), change AS (
  SELECT restaurant_id, week, sum(d) AS d FROM (
    SELECT order_id, restaurant_id, week, worth AS d FROM state
    UNION ALL SELECT order_id, restaurant_id, (week + INTERVAL 7 DAY)::DATE, -worth FROM state
  ) WHERE week <= (SELECT max(week) FROM weeks) GROUP BY order_id, restaurant_id, week HAVING sum(d) <> 0
), sums AS (
  SELECT restaurant_id, week, sum(greatest(d, 0)) AS earned, -sum(least(d, 0)) AS reversed FROM change GROUP BY 1, 2
), grid AS (
  SELECT f.restaurant_id, w.week, coalesce(s.earned, 0)::DECIMAL(18,2) AS earned, coalesce(s.reversed, 0)::DECIMAL(18,2) AS reversed,
         row_number() OVER (PARTITION BY f.restaurant_id ORDER BY w.week) AS n
  FROM (SELECT restaurant_id, min(week) AS first FROM sums GROUP BY 1) f JOIN weeks w ON w.week >= f.first
  LEFT JOIN sums s ON s.restaurant_id = f.restaurant_id AND s.week = w.week
), r AS (
  SELECT *, 0::DECIMAL(18,2) AS carried_in, greatest(0, reversed - earned)::DECIMAL(18,2) AS carried_out FROM grid WHERE n = 1
  UNION ALL
  SELECT g.*, r.carried_out, greatest(0, r.carried_out + g.reversed - g.earned)::DECIMAL(18,2)
  FROM r JOIN grid g ON g.restaurant_id = r.restaurant_id AND g.n = r.n + 1
)
SELECT restaurant_id, week AS week_start, earned, reversed, carried_in, greatest(0, earned - reversed - carried_in)::DECIMAL(18,2) AS payout, carried_out FROM r
