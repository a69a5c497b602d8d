-- reads: revenue_population, metric_population
-- Count, min, max, mean and median of each metric over its own positive values.
WITH vals AS (
  SELECT 'revenue' AS metric, CAST(revenue_net AS DOUBLE) AS value FROM revenue_population
  UNION ALL SELECT 'units', CAST(units_net AS DOUBLE) FROM metric_population WHERE units_net > 0
  UNION ALL SELECT 'brands', CAST(brand_count AS DOUBLE) FROM metric_population WHERE brand_count > 0
  UNION ALL SELECT 'punctuality', punctuality FROM metric_population WHERE punctuality > 0
)
SELECT metric, COUNT(*) AS count, MIN(value) AS min, MAX(value) AS max, AVG(value) AS mean, quantile_cont(value, 0.5) AS median
FROM vals GROUP BY metric
