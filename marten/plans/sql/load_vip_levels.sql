-- Typed rows of the vip_level_log lines that are JSON objects.
SELECT CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
       json_extract_string(line, '$.vip_level') AS vip_level,
       json_extract_string(line, '$.start_time') AS start_time,
       json_extract_string(line, '$.end_time') AS end_time,
       json_extract_string(line, '$.last_modify_time') AS last_modify_time,
       json_extract_string(line, '$.max_free') AS max_free,
       json_extract_string(line, '$.min_free') AS min_free,
       json_extract_string(line, '$.next_level') AS next_level,
       json_extract_string(line, '$.operator') AS operator,
       json_extract_string(line, '$.dn') AS dn
FROM vip_level_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
