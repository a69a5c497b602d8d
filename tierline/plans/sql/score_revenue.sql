-- reads: customer_profile
-- Revenue points from banded net revenue (lower limits 50000, 30001, 15001, 5001).
SELECT customer_code, revenue_net AS value,
  CAST(CASE WHEN revenue_net >= 50000 THEN 10 WHEN revenue_net >= 30001 THEN 8 WHEN revenue_net >= 15001 THEN 6
            WHEN revenue_net >= 5001 THEN 4 ELSE 2 END AS INTEGER) AS points
FROM customer_profile
