-- reads: customer_tier, brand_net_value
-- Per tier and brand: customers, summed net value and its share of the tier's net value (2 places, half to even).
WITH t AS (
  SELECT ct.tier, b.brand, b.net_value FROM customer_tier ct JOIN brand_net_value b ON b.customer_code = ct.customer_code
),
g AS (
  SELECT tier, brand, COUNT(*) AS customers, CAST(SUM(net_value) AS DECIMAL(18,2)) AS net_value,
    CAST(ROUND(SUM(net_value) * 100) AS HUGEINT) AS cents
  FROM t GROUP BY tier, brand
),
w AS (
  SELECT *, SUM(cents) OVER (PARTITION BY tier) AS tier_cents FROM g
),
q AS (
  SELECT *, abs(cents) * 10000 AS a, abs(tier_cents) AS b FROM w
)
SELECT tier, brand, customers, net_value,
  CASE WHEN tier_cents = 0 THEN CAST(0 AS DECIMAL(9,2))
    ELSE CAST(sign(cents) * sign(tier_cents) * (a // b + CASE WHEN 2 * (a % b) > b THEN 1
      WHEN 2 * (a % b) = b AND (a // b) % 2 = 1 THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / 100 END AS share_pct
FROM q
