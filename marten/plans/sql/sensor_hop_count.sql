-- Readings per sensor in windows [4k, 4k+10) seconds.
SELECT sensor_id AS id, count(*) AS count, make_timestamp((k * 4 + 10) * 1000000) AS window_end
FROM sensor_readings,
     generate_series(CAST(ceil((ts - 9) / 4) AS BIGINT), CAST(floor(ts / 4) AS BIGINT)) AS g(k)
GROUP BY sensor_id, k
