-- One sensor's readings.
SELECT sensor_id AS id, temperature
FROM sensor_readings
WHERE sensor_id = 'hall_main_1'
