-- Rows written per detail table and partition by the nightly load.
SELECT 'ads' AS table_name, CAST(NULL AS VARCHAR) AS dt, json_extract_string(line, '$.dn') AS dn, count(*) AS row_count
FROM ad_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 2, 3
UNION ALL
SELECT 'websites' AS table_name, CAST(NULL AS VARCHAR) AS dt, json_extract_string(line, '$.dn') AS dn, count(*) AS row_count
FROM website_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 2, 3
UNION ALL
SELECT 'vip_levels' AS table_name, CAST(NULL AS VARCHAR) AS dt, json_extract_string(line, '$.dn') AS dn, count(*) AS row_count
FROM vip_level_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 2, 3
UNION ALL
SELECT 'members' AS table_name, json_extract_string(line, '$.dt') AS dt, json_extract_string(line, '$.dn') AS dn, count(*) AS row_count
FROM member_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 2, 3
UNION ALL
SELECT 'registrations' AS table_name, json_extract_string(line, '$.dt') AS dt, json_extract_string(line, '$.dn') AS dn, count(*) AS row_count
FROM member_reg_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 2, 3
UNION ALL
SELECT 'payments' AS table_name, json_extract_string(line, '$.dt') AS dt, json_extract_string(line, '$.dn') AS dn, count(*) AS row_count
FROM pay_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 2, 3
