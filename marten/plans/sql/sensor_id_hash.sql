-- Each reading with the JVM string hash of its id (folded over UTF-16 code units, wrapping at
-- 32 bits) times 1.23, cut toward zero and clamped to the int range.
WITH folded AS (
  SELECT sensor_id, ts,
         list_reduce(
           list_prepend(CAST(0 AS BIGINT),
                        list_transform(string_split(sensor_id, ''), lambda c: CAST(unicode(c) AS BIGINT))),
           lambda acc, cp: CASE WHEN cp < 65536 THEN (acc * 31 + cp) % 4294967296
                                ELSE (((acc * 31 + 55296 + ((cp - 65536) >> 10)) % 4294967296) * 31
                                      + 56320 + ((cp - 65536) & 1023)) % 4294967296 END
         ) AS h
  FROM sensor_readings
)
SELECT sensor_id AS id, ts,
       CAST(CASE WHEN sensor_id = '' THEN 0
                 ELSE trunc(greatest(least((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) * CAST(1.23 AS DOUBLE),
                                           2147483647.0), -2147483648.0)) END AS INTEGER) AS hash_code
FROM folded
