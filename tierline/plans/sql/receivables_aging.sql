-- reads: due_date_roll, receivable_amount
-- Unpaid titles of every method by age at 2025-07-01 00:00 UTC.
WITH late AS (
  SELECT r.method, a.open_amount, (1751328000 - epoch(d.rolled_due)) / 86400.0 AS days
  FROM receivables r JOIN due_date_roll d USING (entry_id) JOIN receivable_amount a USING (entry_id)
  WHERE r.entry_type = 'R' AND r.replaced = false AND r.is_title = true
    AND r.paid_amount IS NULL AND r.paid_at IS NULL AND r.settled IS NOT TRUE
)
SELECT method,
  CASE WHEN days < 0 THEN 'upcoming' WHEN days IS NULL OR days = 0 THEN 'none' WHEN days <= 7 THEN 'overdue_7'
    WHEN days <= 15 THEN 'overdue_15' WHEN days <= 30 THEN 'overdue_30' ELSE 'overdue_over_30' END AS age,
  COUNT(*) AS entries, SUM(open_amount) AS open_amount
FROM late GROUP BY ALL
