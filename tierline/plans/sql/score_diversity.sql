-- reads: customer_profile
-- Diversity points from the brand count (the list length when the count is 0).
SELECT customer_code, value,
  CAST(CASE WHEN value >= 6 THEN 10 WHEN value >= 4 THEN 8 WHEN value >= 2 THEN 6 WHEN value = 1 THEN 4 ELSE 0 END AS INTEGER) AS points
FROM (SELECT customer_code, CAST(CASE WHEN brand_count = 0 THEN len(brands) ELSE brand_count END AS INTEGER) AS value FROM customer_profile)
