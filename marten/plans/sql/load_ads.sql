-- Typed rows of the ad_log lines that are JSON objects.
SELECT CASE WHEN json_extract_string(line, '$.adid') IS NULL OR json_extract_string(line, '$.adid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.adid') AS INTEGER) END AS adid,
       json_extract_string(line, '$.adname') AS adname,
       json_extract_string(line, '$.dn') AS dn
FROM ad_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
