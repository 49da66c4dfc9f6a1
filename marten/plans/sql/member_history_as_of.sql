-- Each member's version valid on 2024-01-15.
WITH payments AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         json_extract_string(line, '$.paymoney') AS paymoney,
         CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR json_extract_string(line, '$.siteid') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS INTEGER) END AS siteid,
         CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR json_extract_string(line, '$.vip_id') = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS INTEGER) END AS vip_id,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM pay_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), vip_levels AS (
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
), totals AS (
  SELECT p.uid, p.dn, p.dt, CAST(sum(TRY_CAST(p.paymoney AS DECIMAL(10, 4))) AS DECIMAL(20, 4)) AS paymoney,
         max(v.vip_level) AS vip_level
  FROM payments p LEFT JOIN vip_levels v ON p.vip_id = v.vip_id AND p.dn = v.dn
  WHERE p.dt IS NOT NULL
  GROUP BY p.uid, p.dn, p.dt
), history AS (
  SELECT uid,
         CAST(sum(paymoney) OVER (PARTITION BY uid, dn ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 4)) AS paymoney,
         vip_level,
         strftime(strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
         coalesce(strftime(strptime(lead(dt) OVER (PARTITION BY uid, dn ORDER BY dt), '%Y%m%d'), '%Y-%m-%d'), '9999-12-31') AS end_time,
         dn
  FROM totals
)
SELECT uid, dn, paymoney, vip_level, start_time FROM history
WHERE start_time <= '2024-01-15' AND '2024-01-15' < end_time
