-- Codes held by two or more parties, the lowest party id and the others.
WITH g AS (
  SELECT party_code, COUNT(*) AS n, MIN(party_id) AS chosen
  FROM parties WHERE party_code IS NOT NULL
  GROUP BY party_code HAVING COUNT(*) >= 2
)
SELECT g.party_code AS customer_code, g.n AS parties, g.chosen AS chosen_id,
       list_sort(list(p.party_id) FILTER (WHERE p.party_id <> g.chosen)) AS other_ids
FROM g JOIN parties p ON p.party_code = g.party_code
GROUP BY g.party_code, g.n, g.chosen
