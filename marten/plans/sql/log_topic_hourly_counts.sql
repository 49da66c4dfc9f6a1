-- Hourly lines, kept and dropped per topic.
WITH tagged AS (
  SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
         CASE WHEN contains(body, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic,
         coalesce(body IS NOT NULL
           AND CASE WHEN contains(body, '"en":"start"')
                    THEN length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0
                         AND starts_with(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '{')
                         AND ends_with(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '}')
                    ELSE length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0 END,
           false) AS kept
  FROM app_log_lines
)
SELECT hour_start, topic, count(*) AS lines, count(*) FILTER (WHERE kept) AS kept,
       count(*) - count(*) FILTER (WHERE kept) AS dropped
FROM tagged
GROUP BY 1, 2
