-- Every party with a name.
SELECT party_id AS customer_id, party_code AS customer_code, legal_name AS name
FROM parties
WHERE legal_name IS NOT NULL
