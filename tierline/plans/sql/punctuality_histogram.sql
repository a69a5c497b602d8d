-- reads: metric_population
-- 20 bins of 5 points over 0 to 100 of positive punctuality clipped into that range; the last bin holds 100.
WITH v AS (SELECT least(greatest(punctuality, 0.0), 100.0) AS x FROM metric_population WHERE punctuality > 0),
b AS (SELECT i + 1 AS bin, i * 5.0 AS lower, (i + 1) * 5.0 AS upper FROM range(20) t(i) WHERE (SELECT COUNT(*) FROM v) > 0)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
  (SELECT COUNT(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 20 AND x <= upper))) AS count
FROM b
