-- Running count per sensor as a changelog: additions 1..n and withdrawals 1..n-1.
WITH counts AS (SELECT sensor_id AS id, count(*) AS n FROM sensor_readings GROUP BY sensor_id)
SELECT true AS is_add, id, k AS count FROM counts, generate_series(1, n) AS g(k)
UNION ALL
SELECT false AS is_add, id, k AS count FROM counts, generate_series(1, n - 1) AS g(k)
