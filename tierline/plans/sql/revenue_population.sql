-- Stored documents (valid JSON objects) whose revenue.net, a number or numeric text, is above 0.
SELECT doc_id, customer_code, name, revenue_net FROM (
  SELECT doc_id, json_extract_string(body, '$.customer_code') AS customer_code, json_extract_string(body, '$.name') AS name,
    CAST(TRY_CAST(json_extract_string(body, '$.revenue.net') AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS revenue_net
  FROM profile_store WHERE json_valid(body) AND json_type(body) = 'OBJECT'
) WHERE revenue_net > 0
