-- reads: credit_exposure, delinquency
-- Codes that use at least 80 % of their credit limit, with the party of lowest id.
SELECT c.customer_code, p.party_id AS customer_id, COALESCE(p.legal_name, '') AS name,
  CASE WHEN c.credit_used > c.credit_limit THEN 'over' ELSE 'near' END AS status, c.credit_limit, c.credit_used,
  COALESCE(d.overdue_amount, 0) AS overdue_amount, c.credit_limit - c.credit_used AS headroom,
  CASE WHEN c.credit_limit > 0 THEN CAST(c.credit_used AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) * 100 END AS used_pct
FROM credit_exposure c
JOIN (SELECT * FROM parties QUALIFY row_number() OVER (PARTITION BY party_code ORDER BY party_id) = 1) p ON p.party_code = c.customer_code
LEFT JOIN delinquency d USING (customer_code)
WHERE c.credit_used > 0 AND c.credit_used * 10 >= c.credit_limit * 8
