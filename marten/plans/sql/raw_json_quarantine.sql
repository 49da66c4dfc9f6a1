-- Raw warehouse log lines that are not one JSON object.
SELECT 'ad_log' AS log_name, line FROM ad_log
WHERE NOT coalesce(json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'website_log' AS log_name, line FROM website_log
WHERE NOT coalesce(json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'vip_level_log' AS log_name, line FROM vip_level_log
WHERE NOT coalesce(json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'member_log' AS log_name, line FROM member_log
WHERE NOT coalesce(json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'member_reg_log' AS log_name, line FROM member_reg_log
WHERE NOT coalesce(json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
UNION ALL
SELECT 'pay_log' AS log_name, line FROM pay_log
WHERE NOT coalesce(json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
