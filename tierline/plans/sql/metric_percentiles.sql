-- reads: revenue_population, metric_population
-- Linearly interpolated P10-P95 of revenue, units and punctuality, and P99 of revenue.
WITH vals AS (
  SELECT 'revenue' AS metric, CAST(revenue_net AS DOUBLE) AS value FROM revenue_population
  UNION ALL SELECT 'units', CAST(units_net AS DOUBLE) FROM metric_population WHERE units_net > 0
  UNION ALL SELECT 'punctuality', punctuality FROM metric_population WHERE punctuality > 0
),
q AS (SELECT metric, quantile_cont(value, [0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS qs FROM vals GROUP BY metric),
u AS (SELECT metric, unnest([10, 25, 50, 75, 90, 95, 99]) AS p, unnest(qs) AS value FROM q)
SELECT metric, CAST(p AS INTEGER) AS p, value FROM u WHERE p <> 99 OR metric = 'revenue'
