-- reads: receivables_by_customer, receivable_amount, due_date_roll, credit_exposure, receivables_eligible
-- Joint exposure of codes linked by shared ledger entries, at 2025-07-01 00:00 UTC.
WITH RECURSIVE link AS (
  SELECT DISTINCT x.customer_code AS a, y.customer_code AS b
  FROM receivables_by_customer x JOIN receivables_by_customer y USING (entry_id) WHERE x.customer_code <> y.customer_code
), reach AS (
  SELECT a, b FROM link
  UNION
  SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
), member AS (
  SELECT a AS customer_code, MIN(b) AS group_code, COUNT(*) AS group_size FROM reach GROUP BY a
), owed AS (
  SELECT DISTINCT m.group_code, entry_id, o.open_amount, epoch(d.rolled_due) < 1751328000 AS late
  FROM receivables_by_customer c JOIN member m USING (customer_code) JOIN receivables_eligible e USING (entry_id)
  JOIN receivables r USING (entry_id) JOIN receivable_amount o USING (entry_id) JOIN due_date_roll d USING (entry_id)
  WHERE r.paid_amount IS NULL AND r.paid_at IS NULL AND r.settled IS NOT TRUE AND epoch(d.rolled_due) <> 1751328000
)
SELECT m.customer_code, m.group_code, m.group_size,
  COALESCE((SELECT SUM(c.credit_limit) FROM member n JOIN credit_exposure c USING (customer_code) WHERE n.group_code = m.group_code), 0) AS group_limit,
  COALESCE((SELECT SUM(open_amount) FROM owed o WHERE o.group_code = m.group_code), 0) AS group_used,
  COALESCE((SELECT SUM(open_amount) FROM owed o WHERE o.group_code = m.group_code AND o.late), 0) AS group_overdue
FROM member m
