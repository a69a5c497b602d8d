-- reads: score_revenue, score_frequency, score_punctuality, score_volume, score_diversity
-- Weighted score: 0.40, 0.25, 0.15, 0.10 and 0.10 times the five criterion points, exact, to 2 places.
SELECT r.customer_code,
  CAST(CAST(0.40 * r.points + 0.25 * f.points + 0.15 * p.points + 0.10 * v.points + 0.10 * d.points AS DECIMAL(10,2)) AS DOUBLE) AS score
FROM score_revenue r
JOIN score_frequency f ON f.customer_code = r.customer_code
JOIN score_punctuality p ON p.customer_code = r.customer_code
JOIN score_volume v ON v.customer_code = r.customer_code
JOIN score_diversity d ON d.customer_code = r.customer_code
