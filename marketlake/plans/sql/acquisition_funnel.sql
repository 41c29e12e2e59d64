WITH c AS (
  SELECT * FROM ad_reports QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY report_id) = 1
), a AS (
  SELECT d.user_id, d.acquisition_channel AS channel, c.campaign_id, d.created_at AS attributed_at
  FROM diners d LEFT JOIN c ON c.channel = d.acquisition_channel
    AND d.created_at BETWEEN CAST(c.start_date AS TIMESTAMP) AND CAST(c.end_date AS TIMESTAMP)
  WHERE d.acquisition_channel IN ('google', 'meta', 'tiktok')
  QUALIFY row_number() OVER (PARTITION BY d.user_id ORDER BY c.start_date DESC, c.campaign_id) = 1
), cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), s AS (
  SELECT user_id, count(*) AS n, sum(subtotal * 0.20 + delivery_fee * 0.60) AS revenue FROM cur WHERE status = 'completed' GROUP BY 1
), b AS (
  SELECT campaign_id, count(*) AS signups, count(*) FILTER (WHERE n > 0) AS first_orders, count(*) FILTER (WHERE n > 1) AS repeat_orders,
         coalesce(sum(n), 0)::BIGINT AS orders, round_even(sum(revenue), 2) AS revenue
  FROM a LEFT JOIN s USING (user_id) WHERE campaign_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT campaign_id, arg_min(channel, report_id) AS channel, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(installs)::BIGINT AS installs
  FROM ad_reports GROUP BY 1
)
SELECT campaign_id, channel, impressions, clicks, installs, coalesce(signups, 0) AS signups, coalesce(first_orders, 0) AS first_orders,
       coalesce(repeat_orders, 0) AS repeat_orders, clicks::DOUBLE / nullif(impressions, 0) AS click_rate, installs::DOUBLE / nullif(clicks, 0) AS install_rate,
       coalesce(signups, 0)::DOUBLE / nullif(installs, 0) AS signup_rate, first_orders::DOUBLE / nullif(signups, 0) AS first_order_rate,
       repeat_orders::DOUBLE / nullif(first_orders, 0) AS repeat_rate
FROM r LEFT JOIN b USING (campaign_id)
