WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), s AS (
  SELECT user_id, count(*) AS n, count(*) FILTER (WHERE status = 'completed') AS c FROM cur GROUP BY 1
), f AS (
  SELECT coalesce(acquisition_channel, 'unknown') AS channel, date_trunc('month', created_at)::DATE AS month,
         count(*) AS signups, count(*) FILTER (WHERE s.n > 0) AS ordered, count(*) FILTER (WHERE s.c > 0) AS first_orders,
         count(*) FILTER (WHERE s.c > 1) AS repeat_orders
  FROM diners LEFT JOIN s USING (user_id) GROUP BY 1, 2
), a AS (
  SELECT channel, date_trunc('month', date)::DATE AS month, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(installs)::BIGINT AS installs
  FROM ad_reports GROUP BY 1, 2
)
SELECT channel, month, impressions, clicks, installs, coalesce(signups, 0) AS signups, coalesce(ordered, 0) AS ordered,
       coalesce(first_orders, 0) AS first_orders, coalesce(repeat_orders, 0) AS repeat_orders,
       clicks::DOUBLE / nullif(impressions, 0) AS click_rate, installs::DOUBLE / nullif(clicks, 0) AS install_rate,
       coalesce(signups, 0)::DOUBLE / nullif(installs, 0) AS signup_rate, first_orders::DOUBLE / nullif(signups, 0) AS first_order_rate,
       repeat_orders::DOUBLE / nullif(first_orders, 0) AS repeat_rate
FROM f FULL JOIN a USING (channel, month)
