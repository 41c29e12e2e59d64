WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (
  SELECT order_id, sum(unit_price * quantity) AS s
  FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) GROUP BY order_id
), j AS (
  SELECT c.order_id, c.discount_amount, c.tip_amount,
         CAST(round_even(coalesce(l.s, 0), 2) AS DECIMAL(18,2)) AS subtotal,
         round(2 * 6371.0 * asin(sqrt(pow(sin(radians(coalesce(d.lat, 37.77) - coalesce(r.lat, 37.77)) / 2), 2)
             + cos(radians(coalesce(r.lat, 37.77))) * cos(radians(coalesce(d.lat, 37.77)))
             * pow(sin(radians(coalesce(d.lng, -122.42) - coalesce(r.lng, -122.42)) / 2), 2))) * 1.3, 2) AS road_km
  FROM cur c LEFT JOIN restaurants r USING (restaurant_id) LEFT JOIN diners d USING (user_id)
  LEFT JOIN lines l USING (order_id)
), f AS (
  SELECT *, CAST(round_even(least(2.49 + 0.80 * CAST(road_km AS DECIMAL(18,2)), 8.99), 2) AS DECIMAL(18,2)) AS delivery_fee FROM j
)
SELECT order_id, subtotal, road_km, delivery_fee,
       CAST(subtotal + delivery_fee - discount_amount + tip_amount AS DECIMAL(18,2)) AS total
FROM f
