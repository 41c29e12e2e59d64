WITH w AS (
  SELECT zone_id, restaurant_id,
         greatest(0.001, coalesce(rating, 3.0) * coalesce(rating, 3.0) * CASE WHEN is_promoted THEN 1.5 ELSE 1.0 END) AS weight
  FROM restaurants WHERE is_active
), r AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY weight DESC, restaurant_id) AS rank FROM w)
SELECT zone_id, CAST(rank AS INTEGER) AS rank, restaurant_id, weight FROM r WHERE rank <= 10
