WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), n AS (SELECT user_id, count(*) AS c FROM cur GROUP BY user_id)
SELECT d.user_id, coalesce(n.c, 0) AS orders,
       CASE WHEN coalesce(n.c, 0) > 10 THEN 1.5 WHEN coalesce(n.c, 0) > 5 THEN 1.2 ELSE 1.0 END::DOUBLE AS multiplier
FROM diners d LEFT JOIN n USING (user_id)
