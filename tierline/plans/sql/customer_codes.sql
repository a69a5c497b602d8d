-- Every party with a customer code; a missing name is empty text.
SELECT party_id AS customer_id, party_code AS customer_code, COALESCE(legal_name, '') AS name
FROM parties
WHERE party_code IS NOT NULL
