-- Registrations and distinct members per site, day and registration channel.
WITH r AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         CASE json_extract_string(line, '$.regsource')
              WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat'
              ELSE 'other' END AS regsourcename,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM member_reg_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT dn, dt, regsourcename, count(*) AS registrations, count(DISTINCT uid) AS members
FROM r
GROUP BY dn, dt, regsourcename
