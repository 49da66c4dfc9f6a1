-- Distinct clicking users per window [300k, 300k+3600) seconds (the estimate is exact at this size).
SELECT make_timestamp((k * 300 + 3600) * 1000000) AS window_end, count(DISTINCT user_id) AS users
FROM user_behavior,
     generate_series(CAST(ceil((ts - 3599) / 300) AS BIGINT), CAST(floor(ts / 300) AS BIGINT)) AS g(k)
WHERE behavior = 'pv'
GROUP BY k
