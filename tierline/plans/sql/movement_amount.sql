-- First usable amount of final, gross, total and plain text, else 0.
SELECT DISTINCT movement_id,
  CAST(ROUND(CASE
    WHEN final_amount IS NOT NULL AND final_amount <> 0 THEN CAST(final_amount AS DECIMAL(38,10))
    WHEN gross_amount IS NOT NULL AND gross_amount <> 0 THEN CAST(gross_amount AS DECIMAL(38,10))
    WHEN total_amount IS NOT NULL AND total_amount <> 0 THEN CAST(total_amount AS DECIMAL(38,10))
    WHEN plain_amount IS NOT NULL AND plain_amount <> '' THEN COALESCE(TRY_CAST(plain_amount AS DECIMAL(38,10)), 0)
    ELSE 0 END, 2) AS DECIMAL(18,2)) AS amount
FROM movements
