-- Typed rows of the member_reg_log lines that are JSON objects.
SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
       json_extract_string(line, '$.appkey') AS appkey,
       json_extract_string(line, '$.appregurl') AS appregurl,
       json_extract_string(line, '$.bdp_uuid') AS bdp_uuid,
       json_extract_string(line, '$.createtime') AS createtime,
       json_extract_string(line, '$.webA') AS domain,
       json_extract_string(line, '$.isranreg') AS isranreg,
       json_extract_string(line, '$.regsource') AS regsource,
       CASE json_extract_string(line, '$.regsource') WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
       CASE WHEN json_extract_string(line, '$.websiteid') IS NULL OR json_extract_string(line, '$.websiteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.websiteid') AS INTEGER) END AS websiteid,
       json_extract_string(line, '$.dt') AS dt,
       json_extract_string(line, '$.dn') AS dn
FROM member_reg_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
