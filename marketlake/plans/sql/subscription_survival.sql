WITH s AS (
  SELECT CAST(floor((epoch(coalesce(ended_at, TIMESTAMP '2026-01-01 00:00:00')) - epoch(started_at)) / (30 * 86400)) AS INTEGER) AS period,
         ended_at IS NOT NULL AS ended
  FROM user_subscriptions
), g AS (SELECT CAST(p AS INTEGER) AS period FROM range(0, (SELECT max(period) + 1 FROM s)) r(p)),
c AS (
  SELECT g.period, count(*) FILTER (WHERE s.ended) AS churned, count(*) FILTER (WHERE NOT s.ended) AS censored
  FROM g LEFT JOIN s USING (period) GROUP BY g.period
), a AS (
  SELECT period, churned, censored,
         sum(churned + censored) OVER (ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
  FROM c
), h AS (SELECT *, CASE WHEN at_risk = 0 THEN NULL ELSE churned::DOUBLE / at_risk END AS hazard FROM a)
SELECT period, CAST(at_risk AS BIGINT) AS at_risk, churned, censored, hazard,
       product(1 - coalesce(hazard, 0)) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM h
