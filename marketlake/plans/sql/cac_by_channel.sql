WITH cur AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), s AS (
  SELECT user_id, count(*) FILTER (WHERE status = 'completed') AS c,
         sum(subtotal * 0.20 + delivery_fee * 0.60) FILTER (WHERE status = 'completed') AS rev
  FROM cur GROUP BY 1
), f AS (
  SELECT coalesce(acquisition_channel, 'unknown') AS channel, count(*) AS new_diners,
         count(*) FILTER (WHERE s.c > 0) AS ordering_diners, CAST(round(coalesce(sum(s.rev), 0), 2) AS DECIMAL(18,2)) AS lifetime_revenue
  FROM diners LEFT JOIN s USING (user_id) GROUP BY 1
), a AS (SELECT channel, CAST(sum(spend) AS DECIMAL(18,2)) AS spend FROM ad_reports GROUP BY 1)
SELECT channel, new_diners, ordering_diners, lifetime_revenue, spend, lifetime_revenue::DOUBLE / new_diners AS ltv_per_diner,
       spend::DOUBLE / new_diners AS cac, lifetime_revenue::DOUBLE / nullif(spend::DOUBLE, 0) AS ltv_to_cac
FROM f LEFT JOIN a USING (channel)
