-- Typed rows of the member_log lines that are JSON objects.
SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
       CASE WHEN json_extract_string(line, '$.ad_id') IS NULL OR json_extract_string(line, '$.ad_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.ad_id') AS INTEGER) END AS ad_id,
       json_extract_string(line, '$.birthday') AS birthday,
       json_extract_string(line, '$.email') AS email,
       CASE WHEN length(json_extract_string(line, '$.fullname')) >= 1 THEN substring(json_extract_string(line, '$.fullname'), 1, 1) || 'xx' END AS fullname,
       json_extract_string(line, '$.iconurl') AS iconurl,
       json_extract_string(line, '$.lastlogin') AS lastlogin,
       json_extract_string(line, '$.mailaddr') AS mailaddr,
       json_extract_string(line, '$.memberlevel') AS memberlevel,
       '******' AS password,
       json_extract_string(line, '$.paymoney') AS paymoney,
       CASE WHEN length(json_extract_string(line, '$.phone')) >= 11 THEN substring(json_extract_string(line, '$.phone'), 1, 3) || '*****' || substring(json_extract_string(line, '$.phone'), 8, 4) END AS phone,
       json_extract_string(line, '$.qq') AS qq,
       json_extract_string(line, '$.register') AS register,
       json_extract_string(line, '$.regupdatetime') AS regupdatetime,
       json_extract_string(line, '$.unitname') AS unitname,
       json_extract_string(line, '$.userip') AS userip,
       json_extract_string(line, '$.zipcode') AS zipcode,
       json_extract_string(line, '$.dt') AS dt,
       json_extract_string(line, '$.dn') AS dn
FROM member_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
