-- reads: score_weighted
-- Tier from the weighted score (limits 9.1, 7.5, 5.0).
SELECT customer_code, score,
  CASE WHEN score >= 9.1 THEN 'Diamante' WHEN score >= 7.5 THEN 'Ouro' WHEN score >= 5.0 THEN 'Prata' ELSE 'Bronze' END AS tier
FROM score_weighted
