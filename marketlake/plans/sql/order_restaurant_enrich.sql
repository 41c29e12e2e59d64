WITH cur AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM restaurants)
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY created_at DESC, pos DESC) = 1
)
SELECT c.order_id, c.restaurant_id, coalesce(r.name, 'unknown') AS restaurant_name,
       coalesce(r.cuisine_type, 'unknown') AS cuisine_type, CAST(coalesce(r.price_tier, 0) AS INTEGER) AS price_tier,
       r.rating
FROM cur c LEFT JOIN r USING (restaurant_id)
