-- Two highest valid temperatures per sensor; equal values take separate ranks.
SELECT id, temperature, rank
FROM (
  SELECT sensor_id AS id, temperature,
         CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS INTEGER) AS rank
  FROM sensor_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
)
WHERE rank <= 2
