WITH pop AS (SELECT * FROM restaurants WHERE is_active AND rating IS NOT NULL),
t AS (SELECT quantile_cont(rating, 0.9) AS threshold FROM pop)
SELECT restaurant_id, rating, threshold, rating >= threshold AS top FROM pop, t
