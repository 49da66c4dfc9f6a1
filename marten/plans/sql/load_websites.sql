-- Typed rows of the website_log lines that are JSON objects.
SELECT CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR json_extract_string(line, '$.siteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS INTEGER) END AS siteid,
       json_extract_string(line, '$.sitename') AS sitename,
       json_extract_string(line, '$.siteurl') AS siteurl,
       CASE WHEN json_extract_string(line, '$.delete') IS NULL OR json_extract_string(line, '$.delete') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.delete') AS INTEGER) END AS delete,
       json_extract_string(line, '$.createtime') AS createtime,
       json_extract_string(line, '$.creator') AS creator,
       json_extract_string(line, '$.dn') AS dn
FROM website_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
