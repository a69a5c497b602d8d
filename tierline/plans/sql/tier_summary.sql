-- reads: customer_profile, customer_tier
-- Profiles per tier (all four listed), share of all profiles to 2 places half to even, and their net revenue.
WITH t AS (
  SELECT ct.tier, cp.revenue_net FROM customer_tier ct JOIN customer_profile cp ON cp.customer_code = ct.customer_code
),
n AS (SELECT COUNT(*) AS total FROM t),
g AS (
  SELECT tiers.tier, COUNT(t.tier) AS customers, CAST(COALESCE(SUM(t.revenue_net), 0) AS DECIMAL(18,2)) AS revenue_net
  FROM (VALUES ('Diamante'), ('Ouro'), ('Prata'), ('Bronze')) tiers(tier) LEFT JOIN t ON t.tier = tiers.tier
  GROUP BY tiers.tier
)
SELECT tier, customers,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST((customers * 10000) // total + CASE WHEN 2 * ((customers * 10000) % total) > total THEN 1
    WHEN 2 * ((customers * 10000) % total) = total AND ((customers * 10000) // total) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END AS share_pct,
  revenue_net
FROM g, n
