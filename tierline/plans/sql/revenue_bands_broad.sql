-- reads: revenue_population
-- Revenue cuts for 10, 8, 6, 4 and 2 points at P90, P75, P50, P25 and P10, truncated, and 0 points from 0.
WITH q AS (SELECT COUNT(*) AS n, quantile_cont(CAST(revenue_net AS DOUBLE), [0.90, 0.75, 0.50, 0.25, 0.10]) AS qs FROM revenue_population),
u AS (SELECT unnest([10, 8, 6, 4, 2]) AS points, unnest(qs) AS v FROM q WHERE n > 0)
SELECT CAST(points AS INTEGER) AS points, CAST(trunc(round(v, 6)) AS BIGINT) AS cut FROM u
UNION ALL SELECT 0, CAST(0 AS BIGINT) FROM q WHERE n > 0
