-- Dates from the first due date to 15 days after the last, with weekend, holiday and business-day flags.
WITH bounds AS (
  SELECT CAST(floor(MIN(due_at) / 86400) AS BIGINT) AS lo, CAST(floor(MAX(due_at) / 86400) AS BIGINT) AS hi FROM receivables
),
days AS (SELECT DATE '1970-01-01' + CAST(unnest(range(lo, hi + 16)) AS INTEGER) AS d FROM bounds),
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
)
SELECT d AS date, weekend, holiday, business_day FROM cal2
