-- reads: revenue_population
-- Revenue cuts for 10, 8, 6 and 4 points at P95, P90, P75 and P50, truncated.
WITH q AS (SELECT COUNT(*) AS n, quantile_cont(CAST(revenue_net AS DOUBLE), [0.95, 0.90, 0.75, 0.50]) AS qs FROM revenue_population),
u AS (SELECT unnest([10, 8, 6, 4]) AS points, unnest(qs) AS v FROM q WHERE n > 0)
SELECT CAST(points AS INTEGER) AS points, CAST(trunc(round(v, 6)) AS BIGINT) AS cut FROM u
