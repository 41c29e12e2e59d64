WITH o AS (
  SELECT driver_id, date_trunc('week', created_at)::DATE AS week_start, count(*) AS deliveries,
         CAST(round_even(sum(delivery_fee) * 0.40, 2) AS DECIMAL(18,2)) AS fee_share, CAST(sum(tip_amount) AS DECIMAL(18,2)) AS tips
  FROM (SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
  WHERE status = 'completed' AND driver_id IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT driver_id, started_at AS a, ended_at AS b FROM zone_log WHERE kind = 'shift' AND driver_id IS NOT NULL AND ended_at > started_at
), w AS (
  SELECT driver_id, CAST(m AS DATE) AS week_start, greatest(a, m) AS a, least(b, m + INTERVAL 7 DAY) AS b
  FROM s, unnest(generate_series(CAST(date_trunc('week', a) AS TIMESTAMP), CAST(date_trunc('week', b) AS TIMESTAMP), INTERVAL 7 DAY)) t(m)
), u AS (
  SELECT driver_id, week_start, greatest(0, epoch_us(b) - epoch_us(greatest(a, coalesce(max(b) OVER (
           PARTITION BY driver_id, week_start ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)))) AS us
  FROM w
), h AS (SELECT driver_id, week_start, sum(us)::BIGINT AS us FROM u GROUP BY 1, 2 HAVING sum(us) > 0
), p AS (
  SELECT driver_id, week_start, coalesce(deliveries, 0) AS deliveries, coalesce(fee_share, 0.00) AS fee_share, coalesce(tips, 0.00) AS tips,
         coalesce(us, 0) / 3.6e9 AS hours, CAST(round_even(CAST(coalesce(us, 0) * 2 AS DECIMAL(30,10)) / 3600000000, 2) AS DECIMAL(18,2)) AS hour_pay
  FROM o FULL JOIN h USING (driver_id, week_start)
)
SELECT *, CAST(fee_share + tips + hour_pay AS DECIMAL(18,2)) AS pay FROM p
