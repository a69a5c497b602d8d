-- Missing brand labels become INDEFINIDO; every other label is kept as it is.
SELECT DISTINCT movement_id,
  CASE WHEN brand IS NULL OR brand IN ('', 'null') THEN 'INDEFINIDO' ELSE brand END AS brand_label
FROM movements
