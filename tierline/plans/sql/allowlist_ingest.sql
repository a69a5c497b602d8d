-- Distinct non-null codes over all eligible-code lists.
SELECT DISTINCT code AS customer_code
FROM (SELECT unnest(codes) AS code FROM allowlists)
WHERE code IS NOT NULL
