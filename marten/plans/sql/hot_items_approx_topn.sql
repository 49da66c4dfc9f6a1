-- Three most-clicked items per window with their counts as estimates.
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
SELECT make_timestamp((k * 300 + 3600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, count AS est_count
FROM ranked
WHERE rank <= 3
