-- reads: metric_population
-- Stored documents per positive brand count, with the unrounded share of the population.
SELECT brand_count, COUNT(*) AS customers, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct
FROM metric_population WHERE brand_count > 0 GROUP BY brand_count
