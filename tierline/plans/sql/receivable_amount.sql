-- Open amount: net text when present, else a non-zero initial amount, else 0.
SELECT entry_id, CAST(ROUND(CASE WHEN net_amount IS NOT NULL AND net_amount <> '' THEN COALESCE(TRY_CAST(net_amount AS DECIMAL(38,10)), 0)
  WHEN initial_amount IS NOT NULL AND initial_amount <> 0 THEN CAST(initial_amount AS DECIMAL(38,10))
  ELSE 0 END, 2) AS DECIMAL(18,2)) AS open_amount
FROM receivables
