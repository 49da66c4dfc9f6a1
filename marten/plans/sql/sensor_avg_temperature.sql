-- Mean of each sensor's temperatures that are neither NULL nor NaN.
SELECT sensor_id AS id,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS avg_temp
FROM sensor_readings
GROUP BY sensor_id
