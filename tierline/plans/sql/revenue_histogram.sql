-- reads: revenue_population
-- 30 equal-width bins of positive net revenue from min to max, half-open except the last.
WITH v AS (SELECT CAST(revenue_net AS DOUBLE) AS x FROM revenue_population),
r AS (
  SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
         CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
  FROM v HAVING COUNT(*) > 0
),
b AS (
  SELECT i + 1 AS bin, i * ((hi - lo) / 30) + lo AS lower, CASE WHEN i = 29 THEN hi ELSE (i + 1) * ((hi - lo) / 30) + lo END AS upper
  FROM r, range(30) t(i)
)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
  (SELECT COUNT(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 30 AND x <= upper))) AS count
FROM b
