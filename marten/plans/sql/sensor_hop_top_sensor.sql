-- The busiest sensor of each window [4k, 4k+10) seconds; ties by smaller id.
WITH counts AS (
  SELECT sensor_id AS id, k, count(*) AS count
  FROM sensor_readings,
       generate_series(CAST(ceil((ts - 9) / 4) AS BIGINT), CAST(floor(ts / 4) AS BIGINT)) AS g(k)
  GROUP BY sensor_id, k
), ranked AS (
  SELECT id, k, count, row_number() OVER (PARTITION BY k ORDER BY count DESC, id) AS rank
  FROM counts
)
SELECT make_timestamp((k * 4 + 10) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, id, count
FROM ranked
WHERE rank <= 1
