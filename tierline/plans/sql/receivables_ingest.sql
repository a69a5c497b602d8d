-- Typed ledger: due time as a timestamp, raw payment text kept, flagged and parsed, money as decimals.
SELECT entry_id, key_0, key_1, key_2, key_3, key_4, document_number, entry_type, replaced, is_title, settled,
  method_code, method, to_timestamp(due_at) AS due_at, paid_at, paid_at IS NOT NULL AS has_paid_at,
  to_timestamp(CAST(NULLIF(TRY_CAST(paid_at AS DECIMAL(38,6)), 0) AS DOUBLE)) AS paid_time,
  CAST(paid_amount AS DECIMAL(18,2)) AS paid_amount, net_amount, CAST(initial_amount AS DECIMAL(18,2)) AS initial_amount
FROM receivables
