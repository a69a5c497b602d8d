-- Typed customer table: one row per party, registration 0 or null unknown, credit as money.
SELECT party_id AS customer_id, party_code AS customer_code, legal_name AS name,
  CASE WHEN registered_at IS NULL OR registered_at = 0 THEN NULL ELSE to_timestamp(registered_at) END AS registered_at,
  CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit
FROM parties
