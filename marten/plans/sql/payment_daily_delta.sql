-- One day's payment total and highest VIP level per member, as an open version.
WITH p AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
         TRY_CAST(json_extract_string(line, '$.paymoney') AS DECIMAL(10, 4)) AS money,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM pay_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), v AS (
  SELECT CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
         json_extract_string(line, '$.vip_level') AS vip_level,
         json_extract_string(line, '$.dn') AS dn
  FROM vip_level_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT p.uid, CAST(sum(p.money) AS DECIMAL(20, 4)) AS paymoney, max(v.vip_level) AS vip_level,
       '2024-01-31' AS start_time, '9999-12-31' AS end_time, p.dn
FROM p LEFT JOIN v ON p.vip_id = v.vip_id AND p.dn = v.dn
WHERE p.dt = '20240131'
GROUP BY p.uid, p.dn
