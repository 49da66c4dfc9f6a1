-- Payments and revenue per site and VIP level, payments left-joined to VIP levels on (vip_id, dn).
WITH p AS (
  SELECT CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
         TRY_CAST(json_extract_string(line, '$.paymoney') AS DECIMAL(10, 4)) AS money,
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
SELECT p.dn, v.vip_level, count(*) AS payments, CAST(sum(p.money) AS DECIMAL(20, 4)) AS revenue
FROM p LEFT JOIN v ON p.vip_id = v.vip_id AND p.dn = v.dn
GROUP BY p.dn, v.vip_level
