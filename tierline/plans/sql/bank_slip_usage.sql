-- Per code: whether any attributed eligible entry's method mentions bank slip.
WITH bounds AS (
  SELECT CAST(floor(MIN(due_at) / 86400) AS BIGINT) AS lo, CAST(floor(MAX(due_at) / 86400) AS BIGINT) AS hi FROM receivables
),
days AS (SELECT DATE '1970-01-01' + CAST(unnest(range(lo, hi + 30)) AS INTEGER) AS d FROM bounds),
years AS (SELECT DISTINCT CAST(year(d) AS BIGINT) AS y FROM days),
e1 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years),
e2 AS (SELECT y, a, b, c, b // 4 AS d4, b % 4 AS e, (b + 8) // 25 AS f FROM e1),
e3 AS (SELECT y, a, c, e, (19 * a + b - d4 - ((b - f + 1) // 3) + 15) % 30 AS h FROM e2),
e4 AS (SELECT y, a, h, (32 + 2 * e + 2 * (c // 4) - h - (c % 4)) % 7 AS l FROM e3),
e5 AS (SELECT y, h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS t FROM e4),
easter AS (SELECT y, make_date(y, t // 31, (t % 31) + 1) AS es FROM e5),
holidays AS (
  SELECT CAST(es + o AS DATE) AS hd FROM easter, (VALUES (-47), (-2), (0), (60)) v(o)
  UNION
  SELECT make_date(y, fm, fd) AS hd FROM years, (VALUES (1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)) f(fm, fd)
),
cal AS (
  SELECT d, isodow(d) >= 6 AS weekend, d IN (SELECT hd FROM holidays) AS holiday FROM days
),
cal2 AS (
  SELECT d, weekend, holiday, NOT weekend AND NOT holiday AS business_day,
    MIN(CASE WHEN NOT weekend AND NOT holiday THEN d END) OVER (ORDER BY d ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS next_bd
  FROM cal
),
rolled AS (
  SELECT r.*,
    CASE WHEN r.due_at IS NULL THEN NULL
      ELSE CAST(date_diff('day', DATE '1970-01-01', c.next_bd) AS BIGINT) * 86400 + (r.due_at - CAST(floor(r.due_at / 86400) AS BIGINT) * 86400) END AS rolled_epoch
  FROM receivables r LEFT JOIN cal2 c ON c.d = DATE '1970-01-01' + CAST(floor(r.due_at / 86400) AS INTEGER)
),
aged AS (
  SELECT *,
    CASE WHEN paid_amount IS NOT NULL OR paid_at IS NOT NULL OR COALESCE(settled, false) THEN 'paid'
         WHEN 1751328000 < rolled_epoch THEN 'upcoming'
         WHEN 1751328000 > rolled_epoch THEN 'overdue' END AS status,
    CAST(ROUND(CASE WHEN net_amount IS NOT NULL AND net_amount <> '' THEN COALESCE(TRY_CAST(net_amount AS DECIMAL(38,10)), 0)
         WHEN initial_amount IS NOT NULL AND initial_amount <> 0 THEN CAST(initial_amount AS DECIMAL(38,10))
         ELSE 0 END, 2) AS DECIMAL(18,2)) AS open_amount,
    NULLIF(TRY_CAST(paid_at AS DECIMAL(38,10)), 0) AS paid_secs
  FROM rolled
  WHERE entry_type = 'R' AND replaced = false AND is_title = true AND method IN ('BOLETO', 'BOLETO BANCO ALFA TBS', 'BOLETO BANCO BETA TBS', 'BOLETO BANCO GAMA TBS', 'BOLETO BANCO DELTA TBS')
),
bucketed AS (
  SELECT *, CASE WHEN status = 'paid' THEN CAST(paid_secs - rolled_epoch AS DOUBLE) / 86400.0 END AS delay_days FROM aged
),
b2 AS (
  SELECT *, CASE WHEN delay_days <= 0 THEN 'on_time' WHEN delay_days <= 7 THEN 'late_7' WHEN delay_days <= 15 THEN 'late_15'
    WHEN delay_days <= 30 THEN 'late_30' WHEN delay_days > 30 THEN 'late_over_30' END AS bucket
  FROM bucketed
),
attr AS (
  SELECT DISTINCT entry_id, code AS customer_code FROM (
    SELECT entry_id, key_0 AS code FROM receivables UNION ALL SELECT entry_id, key_1 FROM receivables
    UNION ALL SELECT entry_id, key_2 FROM receivables UNION ALL SELECT entry_id, key_3 FROM receivables
    UNION ALL SELECT entry_id, key_4 FROM receivables
  ) WHERE code IS NOT NULL AND code <> ''
),
per AS (
  SELECT a.customer_code, b.* EXCLUDE (entry_id) , b.entry_id FROM attr a JOIN b2 b ON a.entry_id = b.entry_id
)
SELECT customer_code, COALESCE(bool_or(COALESCE(contains(lower(method_code), 'boleto'), false) OR COALESCE(contains(lower(method), 'boleto'), false)), false) AS uses_bank_slip
FROM per GROUP BY customer_code
