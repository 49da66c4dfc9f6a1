-- Clicks per item in windows [300k, 300k+3600) seconds.
SELECT item_id, count(*) AS count, make_timestamp((k * 300 + 3600) * 1000000) AS window_end
FROM user_behavior,
     generate_series(CAST(ceil((ts - 3599) / 300) AS BIGINT), CAST(floor(ts / 300) AS BIGINT)) AS g(k)
WHERE behavior = 'pv'
GROUP BY item_id, k
