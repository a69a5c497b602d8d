-- reads: customer_profile
-- Punctuality points from on-time plus up-to-7-days percentages (limits 95, 85, 75, 60).
SELECT customer_code, punctuality_pct AS value,
  CAST(CASE WHEN punctuality_pct >= 95 THEN 10 WHEN punctuality_pct >= 85 THEN 8 WHEN punctuality_pct >= 75 THEN 6
            WHEN punctuality_pct >= 60 THEN 4 ELSE 2 END AS INTEGER) AS points
FROM customer_profile
