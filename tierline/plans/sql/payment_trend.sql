-- reads: payment_delay_bucket, due_date_roll
-- Per code and month of the rolled due time: paid eligible entries, on time and up to 7 days late, with shares.
WITH attr AS (
  SELECT DISTINCT entry_id, code AS customer_code FROM (
    SELECT entry_id, key_0 AS code FROM receivables UNION ALL SELECT entry_id, key_1 FROM receivables
    UNION ALL SELECT entry_id, key_2 FROM receivables UNION ALL SELECT entry_id, key_3 FROM receivables
    UNION ALL SELECT entry_id, key_4 FROM receivables
  ) WHERE code IS NOT NULL AND code <> ''
),
per AS (
  SELECT a.customer_code, strftime(d.rolled_due, '%Y-%m') AS month, p.bucket
  FROM payment_delay_bucket p
  JOIN due_date_roll d ON d.entry_id = p.entry_id
  JOIN attr a ON a.entry_id = p.entry_id
  WHERE d.rolled_due IS NOT NULL
),
g AS (
  SELECT customer_code, month, COUNT(*) AS paid,
    COUNT(*) FILTER (WHERE bucket = 'on_time') AS on_time,
    COUNT(*) FILTER (WHERE bucket = 'late_7') AS late_7
  FROM per GROUP BY customer_code, month
)
SELECT customer_code, month, paid, on_time, late_7,
  CAST((on_time * 10000) // paid + CASE WHEN 2 * ((on_time * 10000) % paid) > paid THEN 1
    WHEN 2 * ((on_time * 10000) % paid) = paid AND ((on_time * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 AS on_time_pct,
  CAST(((on_time + late_7) * 10000) // paid + CASE WHEN 2 * (((on_time + late_7) * 10000) % paid) > paid THEN 1
    WHEN 2 * (((on_time + late_7) * 10000) % paid) = paid AND (((on_time + late_7) * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 AS within_7_pct
FROM g
