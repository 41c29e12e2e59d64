WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), s AS (SELECT zone_id, count(*) AS signups FROM diners GROUP BY 1),
r AS (SELECT zone_id, sum(total) AS revenue FROM cur WHERE status = 'completed' GROUP BY 1),
pz AS (SELECT zone_id, coalesce(s.signups, 0) AS signups, coalesce(r.revenue, 0) AS revenue FROM s FULL JOIN r USING (zone_id)),
k AS (
  SELECT z.city, z.zone_id, z.lat_center AS lat, z.lng_center AS lng, coalesce(pz.signups, 0) AS signups,
         CAST(coalesce(pz.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM zones z LEFT JOIN pz USING (zone_id)
)
SELECT city, zone_id, lat, lng, signups, revenue FROM k
UNION ALL
SELECT city, NULL, NULL, NULL, sum(signups), CAST(sum(revenue) AS DECIMAL(18,2)) FROM k GROUP BY city
UNION ALL
SELECT NULL, NULL, NULL, NULL, coalesce(sum(signups), 0), CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) FROM pz
