WITH c AS (SELECT * FROM catering_orders WHERE status = 'delivered'),
per AS (SELECT account_id, restaurant_id, count(*) AS weight FROM c GROUP BY 1, 2),
tot AS (SELECT account_id, CAST(sum(total) * 100 AS HUGEINT) AS cents FROM c GROUP BY 1),
s AS (
  SELECT p.account_id, p.restaurant_id, p.weight, t.cents,
         floor(t.cents * p.weight / sum(p.weight) OVER (PARTITION BY p.account_id)) AS share,
         row_number() OVER (PARTITION BY p.account_id ORDER BY p.restaurant_id DESC) AS from_end
  FROM per p JOIN tot t USING (account_id)
)
SELECT account_id, restaurant_id, weight,
       CAST((share + CASE WHEN from_end <= cents - sum(share) OVER (PARTITION BY account_id) THEN 1 ELSE 0 END) / 100
            AS DECIMAL(18,2)) AS amount
FROM s
