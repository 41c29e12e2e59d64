WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), j AS (
  SELECT c.order_id, c.created_at,
         coalesce(r.lat, 37.77) AS rlat, coalesce(r.lng, -122.42) AS rlng,
         coalesce(d.lat, 37.77) AS dlat, coalesce(d.lng, -122.42) AS dlng,
         (d.segment = 'office' AND z.zone_id IS NOT NULL AND isodow(c.created_at) <= 5) AS w,
         z.lat_center AS wlat, z.lng_center AS wlng
  FROM cur c LEFT JOIN restaurants r USING (restaurant_id)
  LEFT JOIN diners d USING (user_id)
  LEFT JOIN zones z ON z.zone_id = d.work_zone_id
), k AS (
  SELECT order_id, coalesce(w, false) AS to_work, rlat, rlng,
         CASE WHEN coalesce(w, false) THEN wlat ELSE dlat END AS lat2,
         CASE WHEN coalesce(w, false) THEN wlng ELSE dlng END AS lng2
  FROM j
)
SELECT order_id, to_work,
       round(2 * 6371.0 * asin(sqrt(pow(sin(radians(lat2 - rlat) / 2), 2)
             + cos(radians(rlat)) * cos(radians(lat2)) * pow(sin(radians(lng2 - rlng) / 2), 2))) * 1.3, 2) AS road_km
FROM k
