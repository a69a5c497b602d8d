-- Net units, brand count (list length when missing or 0) and punctuality of stored documents; any of them above 0.
WITH v AS (
  SELECT doc_id, json_extract_string(body, '$.customer_code') AS customer_code,
    COALESCE(CAST(TRY_CAST(json_extract_string(body, '$.units.net') AS DECIMAL(38,10)) AS DECIMAL(18,4)), 0) AS units_net,
    COALESCE(TRY_CAST(json_extract_string(body, '$.brand_count') AS INTEGER), 0) AS counted,
    COALESCE(json_array_length(body, '$.brands'), 0) AS listed,
    COALESCE(TRY_CAST(json_extract_string(body, '$.payments.on_time_pct') AS DOUBLE), 0)
      + COALESCE(TRY_CAST(json_extract_string(body, '$.payments.late_7_pct') AS DOUBLE), 0) AS punctuality
  FROM profile_store WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT doc_id, customer_code, units_net, brand_count, punctuality FROM (
  SELECT doc_id, customer_code, units_net, CAST(CASE WHEN counted = 0 THEN listed ELSE counted END AS INTEGER) AS brand_count, punctuality FROM v
) WHERE units_net > 0 OR brand_count > 0 OR punctuality > 0
