-- reads: metric_population
-- Punctuality cuts for 10, 8, 6 and 4 points at P90, P75, P50 and P25 of positive punctuality, rounded half to even.
WITH q AS (SELECT COUNT(*) AS n, quantile_cont(punctuality, [0.90, 0.75, 0.50, 0.25]) AS qs FROM metric_population WHERE punctuality > 0),
u AS (SELECT unnest([10, 8, 6, 4]) AS points, unnest(qs) AS v FROM q WHERE n > 0)
SELECT CAST(points AS INTEGER) AS points, CAST(round_even(round(v, 6), 0) AS BIGINT) AS cut FROM u
