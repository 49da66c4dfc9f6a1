-- Readings per sensor in windows [10k, 10k+10) seconds.
SELECT sensor_id AS id, count(*) AS count,
       make_timestamp((CAST(floor(ts / 10) AS BIGINT) * 10 + 10) * 1000000) AS window_end
FROM sensor_readings
GROUP BY sensor_id, CAST(floor(ts / 10) AS BIGINT)
