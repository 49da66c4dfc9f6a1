-- As the lateral split of sensor ids, keeping readings whose id yields no piece with NULLs.
WITH pieces AS (
  SELECT sensor_id, ts,
         CASE WHEN sensor_id = '' THEN ['']
              WHEN regexp_replace(sensor_id, '_+$', '') = '' THEN []
              ELSE string_split(regexp_replace(sensor_id, '_+$', ''), '_') END AS words
  FROM sensor_readings
), pieces_or_null AS (
  SELECT sensor_id, ts, CASE WHEN len(words) = 0 THEN [NULL] ELSE words END AS words FROM pieces
)
SELECT sensor_id AS id, ts, word,
       CAST(length(word) + length(regexp_replace(word, '[\x{0}-\x{FFFF}]', '', 'g')) AS INTEGER) AS length
FROM pieces_or_null, unnest(words) AS u(word)
