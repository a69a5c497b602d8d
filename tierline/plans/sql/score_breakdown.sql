-- reads: score_revenue, score_frequency, score_punctuality, score_volume, score_diversity
-- Five rows per profile: criterion, input value, points, weight and weighted points.
SELECT customer_code, 'revenue' AS criterion, CAST(value AS DOUBLE) AS value, points, 0.40 AS weight, CAST(0.40 * points AS DOUBLE) AS weighted FROM score_revenue
UNION ALL SELECT customer_code, 'frequency', CAST(value AS DOUBLE), points, 0.25, CAST(0.25 * points AS DOUBLE) FROM score_frequency
UNION ALL SELECT customer_code, 'punctuality', CAST(value AS DOUBLE), points, 0.15, CAST(0.15 * points AS DOUBLE) FROM score_punctuality
UNION ALL SELECT customer_code, 'volume', CAST(value AS DOUBLE), points, 0.10, CAST(0.10 * points AS DOUBLE) FROM score_volume
UNION ALL SELECT customer_code, 'diversity', CAST(value AS DOUBLE), points, 0.10, CAST(0.10 * points AS DOUBLE) FROM score_diversity
