-- Hourly readings and valid-temperature summary per sensor.
SELECT sensor_id AS id,
       make_timestamp(CAST(floor(ts / 3600) AS BIGINT) * 3600 * 1000000) AS hour_start,
       count(*) AS readings,
       min(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS min_temp,
       max(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS max_temp,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS avg_temp
FROM sensor_readings
GROUP BY 1, 2
