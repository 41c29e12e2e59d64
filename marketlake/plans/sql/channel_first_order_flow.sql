WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), f AS (
  SELECT user_id, platform, total FROM cur WHERE status = 'completed'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
)
SELECT coalesce(d.acquisition_channel, 'unknown') AS channel, coalesce(f.platform, 'none') AS outcome,
       count(*) AS diners, CAST(coalesce(sum(f.total), 0) AS DECIMAL(18,2)) AS spend
FROM diners d LEFT JOIN f USING (user_id) GROUP BY 1, 2
