-- Flagship profile: one row per active code held by a party, every metric
-- taken from the statement of the report that defines it, with 0, false,
-- empty or null where that report has no row for the code.
SELECT a.customer_code, p.customer_id, COALESCE(p.name, '') AS name,
  CASE WHEN p.registered_at IS NULL OR p.registered_at = 0 THEN NULL
       ELSE strftime(DATE '1970-01-01' + CAST(floor(p.registered_at / 86400) AS INTEGER), '%Y-%m-%d') END AS registered_date,
  ps.first_purchase_date, ps.last_purchase_date,
  COALESCE(ce.credit_limit, CAST(COALESCE(p.credit_limit, 0) AS DECIMAL(18,2))) AS credit_limit,
  COALESCE(ce.credit_used, 0) AS credit_used,
  COALESCE(rv.revenue_sales, 0) AS revenue_sales, COALESCE(rv.revenue_returns, 0) AS revenue_returns,
  COALESCE(rv.revenue_net, 0) AS revenue_net,
  COALESCE(pc.cycles, 0) AS cycles, COALESCE(cc.current_cycle, false) AS current_cycle,
  COALESCE(pc.purchase_months, []) AS purchase_months,
  COALESCE(un.units_bought, 0) AS units_bought, COALESCE(un.units_returned, 0) AS units_returned,
  COALESCE(un.units_net, 0) AS units_net,
  CAST(COALESCE(rs.entries, 0) AS BIGINT) AS entries, COALESCE(rs.paid_pct, 0.0) AS paid_pct,
  COALESCE(pp.on_time_pct, 0.0) AS on_time_pct, COALESCE(pp.late_7_pct, 0.0) AS late_7_pct,
  CAST(CAST(COALESCE(pp.on_time_pct, 0.0) AS DECIMAL(10,2)) + CAST(COALESCE(pp.late_7_pct, 0.0) AS DECIMAL(10,2)) AS DOUBLE) AS punctuality_pct,
  COALESCE(dq.delinquent, false) AS delinquent, CAST(COALESCE(dq.days_overdue, 0) AS BIGINT) AS days_overdue,
  COALESCE(dq.overdue_amount, 0) AS overdue_amount, COALESCE(ce.upcoming_amount, 0) AS upcoming_amount,
  COALESCE(bs.uses_bank_slip, false) AS uses_bank_slip,
  CAST(COALESCE(bd.brand_count, 0) AS INTEGER) AS brand_count, COALESCE(bd.brands, []) AS brands
FROM (
-- Non-empty codes with a sale event, limited to the eligible-code lists.
SELECT DISTINCT customer_code
FROM movements
WHERE customer_code IS NOT NULL AND customer_code <> ''
  AND event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN')
  AND customer_code IN (SELECT code FROM (SELECT unnest(codes) AS code FROM allowlists) WHERE code IS NOT NULL)
) a
JOIN (
  SELECT party_code, party_id AS customer_id, legal_name AS name, registered_at, credit_limit FROM (
    SELECT *, row_number() OVER (PARTITION BY party_code ORDER BY party_id) AS rn
    FROM parties WHERE party_code IS NOT NULL AND party_code <> ''
  ) WHERE rn = 1
) p ON p.party_code = a.customer_code
LEFT JOIN (
-- First and last sale time per code, as epoch seconds and UTC date text.
SELECT customer_code, MIN(moved_at) AS first_epoch, MAX(moved_at) AS last_epoch,
  strftime(DATE '1970-01-01' + CAST(floor(MIN(moved_at) / 86400) AS INTEGER), '%Y-%m-%d') AS first_purchase_date,
  strftime(DATE '1970-01-01' + CAST(floor(MAX(moved_at) / 86400) AS INTEGER), '%Y-%m-%d') AS last_purchase_date
FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
WHERE event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN')
GROUP BY customer_code
) ps ON ps.customer_code = a.customer_code
LEFT JOIN (
-- Final value of effective sales and returns since 2024-07-01 (365 days before 2025-07-01 UTC).
WITH m AS (
  SELECT customer_code, moved_at, CAST(final_amount AS DECIMAL(18,2)) AS amount, CAST(quantity AS DECIMAL(18,4)) AS qty,
    COALESCE(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S', false) AS eff_sale,
    COALESCE(event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO') AND cancelled = false AND direction = 'E', false) AS eff_return
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
)
SELECT customer_code,
  CAST(SUM(CASE WHEN eff_sale THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS revenue_sales,
  CAST(SUM(CASE WHEN eff_return THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS revenue_returns,
  CAST(SUM(CASE WHEN eff_sale THEN amount ELSE 0 END) - SUM(CASE WHEN eff_return THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS revenue_net
FROM m
WHERE moved_at >= 1719792000 AND (eff_sale OR eff_return)
GROUP BY customer_code
HAVING SUM(CASE WHEN eff_sale THEN COALESCE(amount, 0) ELSE 0 END) <> 0
) rv ON rv.customer_code = a.customer_code
LEFT JOIN (
-- Distinct UTC months with an effective sale from 2025-01-02 up to 2025-07-01.
WITH m AS (
  SELECT customer_code, moved_at, CAST(final_amount AS DECIMAL(18,2)) AS amount, CAST(quantity AS DECIMAL(18,4)) AS qty,
    COALESCE(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S', false) AS eff_sale,
    COALESCE(event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO') AND cancelled = false AND direction = 'E', false) AS eff_return
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
)
SELECT customer_code, CAST(COUNT(DISTINCT ym) AS INTEGER) AS cycles, list_sort(list(DISTINCT ym)) AS purchase_months
FROM (
  SELECT customer_code, strftime(DATE '1970-01-01' + CAST(floor(moved_at / 86400) AS INTEGER), '%Y-%m') AS ym
  FROM m WHERE eff_sale AND moved_at >= 1735776000 AND moved_at < 1751328000
)
GROUP BY customer_code
) pc ON pc.customer_code = a.customer_code
LEFT JOIN (
-- Whether a code with a sale has an effective sale from 2025-07-01 00:00 UTC on.
SELECT customer_code,
  COALESCE(bool_or(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S' AND moved_at >= 1751328000), false) AS current_cycle
FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
GROUP BY customer_code
HAVING bool_or(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN'))
) cc ON cc.customer_code = a.customer_code
LEFT JOIN (
-- Lifetime units of effective sales and returns.
WITH m AS (
  SELECT customer_code, moved_at, CAST(final_amount AS DECIMAL(18,2)) AS amount, CAST(quantity AS DECIMAL(18,4)) AS qty,
    COALESCE(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S', false) AS eff_sale,
    COALESCE(event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO') AND cancelled = false AND direction = 'E', false) AS eff_return
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
)
SELECT customer_code,
  CAST(SUM(CASE WHEN eff_sale THEN COALESCE(qty, 0) ELSE 0 END) AS DECIMAL(18,4)) AS units_bought,
  CAST(SUM(CASE WHEN eff_return THEN COALESCE(qty, 0) ELSE 0 END) AS DECIMAL(18,4)) AS units_returned,
  CAST(SUM(CASE WHEN eff_sale THEN COALESCE(qty, 0) ELSE 0 END) - SUM(CASE WHEN eff_return THEN COALESCE(qty, 0) ELSE 0 END) AS DECIMAL(18,4)) AS units_net
FROM m
GROUP BY customer_code
HAVING SUM(CASE WHEN eff_sale THEN COALESCE(qty, 0) ELSE 0 END) <> 0
) un ON un.customer_code = a.customer_code
LEFT JOIN (
-- Per code: eligible entries by status, with percentages of all entries.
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
),
g AS (
  SELECT customer_code, COUNT(*) AS entries, COUNT(*) FILTER (WHERE status = 'paid') AS paid,
    COUNT(*) FILTER (WHERE status = 'upcoming') AS upcoming, COUNT(*) FILTER (WHERE status = 'overdue') AS overdue
  FROM per GROUP BY customer_code
)
SELECT customer_code, entries, paid, upcoming, overdue, (CASE WHEN COALESCE(entries, 0) = 0 THEN 0.0 ELSE CAST((paid * 10000) // entries + CASE WHEN 2 * ((paid * 10000) % entries) > entries THEN 1 WHEN 2 * ((paid * 10000) % entries) = entries AND ((paid * 10000) // entries) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS paid_pct,
  (CASE WHEN COALESCE(entries, 0) = 0 THEN 0.0 ELSE CAST((upcoming * 10000) // entries + CASE WHEN 2 * ((upcoming * 10000) % entries) > entries THEN 1 WHEN 2 * ((upcoming * 10000) % entries) = entries AND ((upcoming * 10000) // entries) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS upcoming_pct, (CASE WHEN COALESCE(entries, 0) = 0 THEN 0.0 ELSE CAST((overdue * 10000) // entries + CASE WHEN 2 * ((overdue * 10000) % entries) > entries THEN 1 WHEN 2 * ((overdue * 10000) % entries) = entries AND ((overdue * 10000) // entries) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS overdue_pct
FROM g
) rs ON rs.customer_code = a.customer_code
LEFT JOIN (
-- Per code: paid eligible entries per lateness bucket, with percentages of paid entries.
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
),
g AS (
  SELECT customer_code, COUNT(*) FILTER (WHERE status = 'paid') AS paid,
    COUNT(*) FILTER (WHERE bucket = 'on_time') AS on_time,
    COUNT(*) FILTER (WHERE bucket = 'late_7') AS late_7,
    COUNT(*) FILTER (WHERE bucket = 'late_15') AS late_15,
    COUNT(*) FILTER (WHERE bucket = 'late_30') AS late_30,
    COUNT(*) FILTER (WHERE bucket = 'late_over_30') AS late_over_30
  FROM per GROUP BY customer_code
)
SELECT customer_code, paid, on_time, late_7, late_15, late_30, late_over_30, (CASE WHEN COALESCE(paid, 0) = 0 THEN 0.0 ELSE CAST((on_time * 10000) // paid + CASE WHEN 2 * ((on_time * 10000) % paid) > paid THEN 1 WHEN 2 * ((on_time * 10000) % paid) = paid AND ((on_time * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS on_time_pct, (CASE WHEN COALESCE(paid, 0) = 0 THEN 0.0 ELSE CAST((late_7 * 10000) // paid + CASE WHEN 2 * ((late_7 * 10000) % paid) > paid THEN 1 WHEN 2 * ((late_7 * 10000) % paid) = paid AND ((late_7 * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS late_7_pct, (CASE WHEN COALESCE(paid, 0) = 0 THEN 0.0 ELSE CAST((late_15 * 10000) // paid + CASE WHEN 2 * ((late_15 * 10000) % paid) > paid THEN 1 WHEN 2 * ((late_15 * 10000) % paid) = paid AND ((late_15 * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS late_15_pct, (CASE WHEN COALESCE(paid, 0) = 0 THEN 0.0 ELSE CAST((late_30 * 10000) // paid + CASE WHEN 2 * ((late_30 * 10000) % paid) > paid THEN 1 WHEN 2 * ((late_30 * 10000) % paid) = paid AND ((late_30 * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS late_30_pct, (CASE WHEN COALESCE(paid, 0) = 0 THEN 0.0 ELSE CAST((late_over_30 * 10000) // paid + CASE WHEN 2 * ((late_over_30 * 10000) % paid) > paid THEN 1 WHEN 2 * ((late_over_30 * 10000) % paid) = paid AND ((late_over_30 * 10000) // paid) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS late_over_30_pct
FROM g
) pp ON pp.customer_code = a.customer_code
LEFT JOIN (
-- Per code: anything overdue, the worst overdue whole days and the overdue open amount.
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
SELECT customer_code, COALESCE(bool_or(status = 'overdue'), false) AS delinquent,
  CAST(COALESCE(floor(MAX(CASE WHEN status = 'overdue' THEN 1751328000 - rolled_epoch END) / 86400), 0) AS BIGINT) AS days_overdue,
  CAST(COALESCE(SUM(CASE WHEN status = 'overdue' THEN open_amount END), 0) AS DECIMAL(18,2)) AS overdue_amount
FROM per GROUP BY customer_code
) dq ON dq.customer_code = a.customer_code
LEFT JOIN (
-- Per coded party (lowest id per code): credit limit, upcoming open amount and credit used.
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
),
amounts AS (
  SELECT customer_code,
    CAST(COALESCE(SUM(CASE WHEN status = 'upcoming' THEN open_amount END), 0) AS DECIMAL(18,2)) AS up,
    CAST(COALESCE(SUM(CASE WHEN status = 'overdue' THEN open_amount END), 0) AS DECIMAL(18,2)) AS od
  FROM per GROUP BY customer_code
),
chosen AS (
  SELECT party_code, credit_limit FROM (
    SELECT party_code, credit_limit, row_number() OVER (PARTITION BY party_code ORDER BY party_id) AS rn
    FROM parties WHERE party_code IS NOT NULL AND party_code <> ''
  ) WHERE rn = 1
)
SELECT c.party_code AS customer_code, CAST(COALESCE(c.credit_limit, 0) AS DECIMAL(18,2)) AS credit_limit,
  CAST(COALESCE(a.up, 0) AS DECIMAL(18,2)) AS upcoming_amount, CAST(COALESCE(a.up, 0) + COALESCE(a.od, 0) AS DECIMAL(18,2)) AS credit_used
FROM chosen c LEFT JOIN amounts a ON a.customer_code = c.party_code
) ce ON ce.customer_code = a.customer_code
LEFT JOIN (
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
) bs ON bs.customer_code = a.customer_code
LEFT JOIN (
-- Number of brands bought and their labels by net value, highest first.
WITH m AS (
  SELECT customer_code,
    CASE WHEN brand IS NULL OR brand IN ('', 'null') THEN 'INDEFINIDO' ELSE brand END AS brand,
    event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AS is_sale,
    CAST(ROUND(CASE
      WHEN final_amount IS NOT NULL AND final_amount <> 0 THEN CAST(final_amount AS DECIMAL(38,10))
      WHEN gross_amount IS NOT NULL AND gross_amount <> 0 THEN CAST(gross_amount AS DECIMAL(38,10))
      WHEN total_amount IS NOT NULL AND total_amount <> 0 THEN CAST(total_amount AS DECIMAL(38,10))
      WHEN plain_amount IS NOT NULL AND plain_amount <> '' THEN COALESCE(TRY_CAST(plain_amount AS DECIMAL(38,10)), 0)
      ELSE 0 END, 2) AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
  WHERE event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') OR event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO')
),
v AS (
  SELECT customer_code, brand,
    CAST(SUM(CASE WHEN is_sale THEN amount ELSE 0 END) - SUM(CASE WHEN NOT is_sale THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS net_value
  FROM m GROUP BY customer_code, brand HAVING bool_or(is_sale)
)
SELECT customer_code, CAST(COUNT(*) AS INTEGER) AS brand_count,
  list(brand ORDER BY net_value DESC, brand ASC) AS brands
FROM v GROUP BY customer_code
) bd ON bd.customer_code = a.customer_code
