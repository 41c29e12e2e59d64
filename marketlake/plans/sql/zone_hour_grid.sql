WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), grid AS (
  SELECT z.zone_id, h AS hour
  FROM zones z, range(TIMESTAMP '2024-01-01 00:00:00' + to_months(z.launch_month - 1),
                      TIMESTAMP '2025-12-31 23:00:01', INTERVAL 1 HOUR) r(h)
), cnt AS (
  SELECT zone_id, date_trunc('hour', created_at) AS hour, count(*) AS orders,
         count(*) FILTER (WHERE status = 'completed') AS completed
  FROM cur GROUP BY 1, 2
)
SELECT g.zone_id, g.hour, coalesce(c.orders, 0) AS orders, coalesce(c.completed, 0) AS completed,
       coalesce(c.orders, 0) = 0 AS empty
FROM grid g LEFT JOIN cnt c USING (zone_id, hour)
