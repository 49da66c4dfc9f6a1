-- One text report per window of its three most-clicked items.
WITH counts AS (
  SELECT item_id, k, count(*) AS count
  FROM user_behavior,
       generate_series(CAST(ceil((ts - 3599) / 300) AS BIGINT), CAST(floor(ts / 300) AS BIGINT)) AS g(k)
  WHERE behavior = 'pv'
  GROUP BY item_id, k
), ranked AS (
  SELECT item_id, k, count, row_number() OVER (PARTITION BY k ORDER BY count DESC, item_id) AS rank
  FROM counts
)
SELECT make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       'Window end: ' || strftime(make_timestamp((k * 300 + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('Item ID: ' || item_id || ', clicks: ' || count, chr(10) ORDER BY rank) || chr(10)
       || repeat('=', 22) AS report
FROM ranked
WHERE rank <= 3
GROUP BY k
