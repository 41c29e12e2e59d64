WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT user_id, count(*) FILTER (WHERE status = 'completed') AS orders, sum(total) FILTER (WHERE status = 'completed') AS spend,
         max(created_at) FILTER (WHERE status = 'completed') AS last_order_at, count(*) FILTER (WHERE status = 'refunded') AS refunds
  FROM cur GROUP BY 1
), top AS (
  SELECT user_id, restaurant_id FROM cur WHERE status = 'completed' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, restaurant_id) = 1
), e AS (SELECT user_id, count(DISTINCT event_timestamp::DATE) AS active_days FROM app_events GROUP BY 1
), c AS (
  SELECT user_id, count(*) FILTER (WHERE kind = 'notification') AS messages, count(opened_at) FILTER (WHERE kind = 'notification') AS opened,
         count(*) FILTER (WHERE kind = 'review') AS reviews, (sum(score) FILTER (WHERE kind = 'review'))::DOUBLE / count(score) FILTER (WHERE kind = 'review') AS mean_score,
         count(*) FILTER (WHERE kind = 'ticket') AS tickets
  FROM customer_contacts GROUP BY 1
)
SELECT d.user_id, coalesce(orders, 0) AS orders, CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend, last_order_at, restaurant_id AS top_restaurant_id,
       coalesce(refunds, 0) AS refunds,
       d.user_id IN (SELECT user_id FROM user_subscriptions WHERE started_at < '2026-01-01' AND (ended_at IS NULL OR ended_at >= '2026-01-01')) AS has_pass,
       coalesce(active_days, 0) AS active_days, coalesce(messages, 0) AS messages, coalesce(opened, 0) AS opened, coalesce(reviews, 0) AS reviews,
       mean_score, coalesce(tickets, 0) AS tickets
FROM diners d LEFT JOIN o USING (user_id) LEFT JOIN top USING (user_id) LEFT JOIN e USING (user_id) LEFT JOIN c USING (user_id)
