-- Count and mean temperature over each reading and the two before it, per sensor,
-- ordered by time then temperature (NULL first, NaN last).
SELECT sensor_id AS id, ts, temperature,
       count(*) OVER w AS cnt,
       avg(temperature) OVER w AS avg_temp
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, temperature ASC NULLS FIRST
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
