-- Median and 95th percentile per sensor: the values at ranks ceil(0.5 n) and ceil(0.95 n) of its
-- valid temperatures (the estimate is exact at this size).
WITH v AS (
  SELECT sensor_id AS id, list_sort(list(temperature)) AS t
  FROM sensor_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  GROUP BY sensor_id
)
SELECT id, t[CAST(ceil(0.5 * len(t)) AS BIGINT)] AS p50, t[CAST(ceil(0.95 * len(t)) AS BIGINT)] AS p95
FROM v
