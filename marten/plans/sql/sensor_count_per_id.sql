-- Readings per sensor.
SELECT sensor_id AS id, count(*) AS count
FROM sensor_readings
GROUP BY sensor_id
