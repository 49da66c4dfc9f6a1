-- Each reading paired with the pieces of its id split at underscores, trailing empty pieces
-- dropped, and each piece's length in UTF-16 code units.
WITH pieces AS (
  SELECT sensor_id, ts,
         CASE WHEN sensor_id = '' THEN ['']
              WHEN regexp_replace(sensor_id, '_+$', '') = '' THEN []
              ELSE string_split(regexp_replace(sensor_id, '_+$', ''), '_') END AS words
  FROM sensor_readings
)
SELECT sensor_id AS id, ts, word,
       CAST(length(word) + length(regexp_replace(word, '[\x{0}-\x{FFFF}]', '', 'g')) AS INTEGER) AS length
FROM pieces, unnest(words) AS u(word)
