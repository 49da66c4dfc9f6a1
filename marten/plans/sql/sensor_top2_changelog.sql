-- The two highest temperatures per sensor as a changelog of ranked rows, in reading order.
-- The second highest of a prefix is the running maximum of min(x, maximum before x).
WITH v AS (
  SELECT sensor_id AS id, ts, temperature,
         max(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top1,
         max(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev1
  FROM sensor_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), y AS (
  SELECT *, CASE WHEN prev1 IS NOT NULL THEN least(temperature, prev1) END AS second
  FROM v
), t AS (
  SELECT id, top1, prev1,
         max(second) OVER (PARTITION BY id ORDER BY ts, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top2,
         max(second) OVER (PARTITION BY id ORDER BY ts, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev2
  FROM y
)
SELECT false AS is_add, id, prev1 AS temperature, 1 AS rank FROM t WHERE prev1 IS NOT NULL AND top1 <> prev1
UNION ALL
SELECT true, id, top1, 1 FROM t WHERE prev1 IS NULL OR top1 <> prev1
UNION ALL
SELECT false, id, prev2, 2 FROM t WHERE prev2 IS NOT NULL AND top2 <> prev2
UNION ALL
SELECT true, id, top2, 2 FROM t WHERE top2 IS NOT NULL AND (prev2 IS NULL OR top2 <> prev2)
