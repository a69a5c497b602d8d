-- reads: customer_profile
-- Frequency points by the exact number of purchase months.
SELECT customer_code, cycles AS value,
  CAST(CASE cycles WHEN 6 THEN 10 WHEN 5 THEN 8 WHEN 4 THEN 6 WHEN 3 THEN 4 WHEN 2 THEN 4 WHEN 1 THEN 2 ELSE 0 END AS INTEGER) AS points
FROM customer_profile
