-- One row per entry and distinct non-empty code in its five key fields.
SELECT DISTINCT entry_id, code AS customer_code FROM (
  SELECT entry_id, key_0 AS code FROM receivables UNION ALL SELECT entry_id, key_1 FROM receivables
  UNION ALL SELECT entry_id, key_2 FROM receivables UNION ALL SELECT entry_id, key_3 FROM receivables
  UNION ALL SELECT entry_id, key_4 FROM receivables
) WHERE code IS NOT NULL AND code <> ''
