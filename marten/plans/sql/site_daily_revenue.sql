-- Payments, distinct payers, revenue and unreadable amounts per site and day,
-- over the payment log lines that are JSON objects.
WITH p AS (
  SELECT CASE WHEN json_extract_string(line, '$.uid') IS NULL OR json_extract_string(line, '$.uid') = '' THEN 0
              ELSE TRY_CAST(json_extract_string(line, '$.uid') AS INTEGER) END AS uid,
         TRY_CAST(json_extract_string(line, '$.paymoney') AS DECIMAL(10, 4)) AS money,
         json_extract_string(line, '$.dt') AS dt,
         json_extract_string(line, '$.dn') AS dn
  FROM pay_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT dn, dt, count(*) AS payments, count(DISTINCT uid) AS members,
       CAST(sum(money) AS DECIMAL(20, 4)) AS revenue, count(*) FILTER (WHERE money IS NULL) AS bad_money
FROM p
GROUP BY dn, dt
