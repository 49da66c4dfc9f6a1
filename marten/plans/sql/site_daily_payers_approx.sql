-- Distinct paying members per site and day (the estimate is exact at this size).
WITH p AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         TRY_CAST(json_extract_string(line, '$.paymoney') AS DECIMAL(10, 4)) AS money,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM pay_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT dn, dt, count(DISTINCT uid) AS payers
FROM p
GROUP BY dn, dt
