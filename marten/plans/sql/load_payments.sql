-- Typed rows of the pay_log lines that are JSON objects.
SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
       json_extract_string(line, '$.paymoney') AS paymoney,
       CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR json_extract_string(line, '$.siteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS INTEGER) END AS siteid,
       CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
       json_extract_string(line, '$.dt') AS dt,
       json_extract_string(line, '$.dn') AS dn
FROM pay_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
