-- Revenue, cycle and current period flags at 2025-07-01 00:00:00 UTC.
SELECT DISTINCT movement_id,
  COALESCE(moved_at >= 1719792000, false) AS in_revenue,
  COALESCE(moved_at >= 1735776000 AND moved_at < 1751328000, false) AS in_cycle,
  COALESCE(moved_at >= 1751328000, false) AS in_current
FROM movements
