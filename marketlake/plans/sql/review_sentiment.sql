WITH o AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT r.contact_id AS review_id,
         CAST(r.score AS DECIMAL(6,2)) + CASE WHEN d.acquisition_channel = 'organic' THEN 0.3 ELSE 0.0 END
         - CASE WHEN o.actual_delivery_mins > o.estimated_delivery_mins + 10 THEN 0.5 ELSE 0.0 END AS score
  FROM customer_contacts r LEFT JOIN o USING (order_id) LEFT JOIN diners d ON d.user_id = r.user_id
  WHERE r.kind = 'review'
), s AS (
  SELECT review_id, CASE WHEN score IS NOT NULL THEN CAST(round_even(least(greatest(score, 1), 5), 0) AS INTEGER) END AS rating FROM r
)
SELECT review_id, rating, CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral' END AS sentiment FROM s
