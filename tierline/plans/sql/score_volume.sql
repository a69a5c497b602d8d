-- reads: customer_profile
-- Volume points from lifetime net units (limits 500, 201, 101, 50).
SELECT customer_code, units_net AS value,
  CAST(CASE WHEN units_net >= 500 THEN 10 WHEN units_net >= 201 THEN 8 WHEN units_net >= 101 THEN 6
            WHEN units_net >= 50 THEN 4 ELSE 2 END AS INTEGER) AS points
FROM customer_profile
