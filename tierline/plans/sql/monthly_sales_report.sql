-- reads: movement_classify, brand_normalize
-- Effective sales and returns before 2025-07-01 UTC per month and brand, beside the same month a year earlier.
WITH rows AS (
  SELECT DISTINCT m.movement_id, k.kind, b.brand_label AS brand, m.customer_code AS code,
    CAST(m.final_amount AS DECIMAL(18,2)) AS amount, CAST(m.quantity AS DECIMAL(18,4)) AS units,
    date_trunc('month', CAST(make_timestamp(m.moved_at * 1000000) AS DATE)) AS month
  FROM movements m JOIN movement_classify k USING (movement_id) JOIN brand_normalize b USING (movement_id)
  WHERE k.effective AND m.moved_at < 1751328000
),
figures AS (
  SELECT month, brand, COALESCE(SUM(amount) FILTER (kind = 'sale'), 0) AS sales, COALESCE(SUM(amount) FILTER (kind = 'return'), 0) AS returns,
    COALESCE(SUM(units) FILTER (kind = 'sale'), 0) - COALESCE(SUM(units) FILTER (kind = 'return'), 0) AS units_net,
    COUNT(DISTINCT code) FILTER (kind = 'sale' AND code <> '') AS buyers
  FROM rows GROUP BY GROUPING SETS ((month, brand), (month))
),
keys AS (
  SELECT month, brand FROM figures UNION SELECT month + INTERVAL 1 YEAR, brand FROM figures WHERE month + INTERVAL 1 YEAR < DATE '2025-07-01'
)
SELECT strftime(k.month, '%Y-%m') AS month, k.brand, COALESCE(n.sales, 0) AS sales, COALESCE(n.returns, 0) AS returns,
  COALESCE(n.sales - n.returns, 0) AS net_sales, COALESCE(n.units_net, 0) AS units_net, COALESCE(n.buyers, 0) AS buyers,
  COALESCE(a.sales - a.returns, 0) AS net_year_ago,
  CASE WHEN a.sales - a.returns > 0
    THEN CAST(COALESCE(n.sales - n.returns, 0) - (a.sales - a.returns) AS DOUBLE) / CAST(a.sales - a.returns AS DOUBLE) * 100 END AS growth_pct
FROM keys k
LEFT JOIN figures n ON n.month = k.month AND n.brand IS NOT DISTINCT FROM k.brand
LEFT JOIN figures a ON a.month + INTERVAL 1 YEAR = k.month AND a.brand IS NOT DISTINCT FROM k.brand
