-- Entries whose key fields name no customer or two or more different ones.
WITH k AS (
  SELECT entry_id, code FROM (
    SELECT entry_id, key_0 AS code FROM receivables UNION ALL SELECT entry_id, key_1 FROM receivables
    UNION ALL SELECT entry_id, key_2 FROM receivables UNION ALL SELECT entry_id, key_3 FROM receivables
    UNION ALL SELECT entry_id, key_4 FROM receivables
  )
),
g AS (
  SELECT entry_id, COALESCE(list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL AND code <> '')), CAST([] AS VARCHAR[])) AS codes FROM k GROUP BY entry_id
)
SELECT entry_id, CASE WHEN len(codes) = 0 THEN 'no_key' ELSE 'conflict' END AS kind, codes FROM g WHERE len(codes) <> 1
