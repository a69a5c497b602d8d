-- reads: movement_classify
-- Customers by month of first effective sale before 2025-07-01 UTC, and who buys in each later month.
WITH sales AS (
  SELECT DISTINCT m.movement_id, m.customer_code AS code, CAST(m.final_amount AS DECIMAL(18,2)) AS amount,
    CAST(date_diff('month', DATE '1970-01-01', CAST(make_timestamp(m.moved_at * 1000000) AS DATE)) AS INTEGER) AS month
  FROM movements m JOIN movement_classify k USING (movement_id)
  WHERE k.kind = 'sale' AND k.effective AND m.customer_code <> '' AND m.moved_at < 1751328000
),
firsts AS (SELECT code, MIN(month) AS cohort FROM sales GROUP BY code),
sizes AS (SELECT cohort, COUNT(*) AS customers FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(range(0, 666 - cohort)) AS months_since FROM sizes),
bought AS (
  SELECT cohort, month - cohort AS months_since, COUNT(DISTINCT code) AS active, SUM(amount) AS sales
  FROM sales JOIN firsts USING (code) GROUP BY ALL
)
SELECT strftime(DATE '1970-01-01' + to_months(CAST(cohort AS INTEGER)), '%Y-%m') AS cohort_month, months_since, customers,
  COALESCE(active, 0) AS active, COALESCE(active, 0) / customers * 100 AS retention_pct,
  CAST(COALESCE(sales, 0) AS DECIMAL(18,2)) AS revenue_sales
FROM grid LEFT JOIN bought USING (cohort, months_since)
