-- Kept app log lines with their topic.
SELECT body, agent, received_at,
       CASE WHEN contains(body, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic
FROM app_log_lines
WHERE body IS NOT NULL
  AND CASE WHEN contains(body, '"en":"start"')
           THEN length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0
                AND starts_with(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '{')
                AND ends_with(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '}')
           ELSE length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0 END
