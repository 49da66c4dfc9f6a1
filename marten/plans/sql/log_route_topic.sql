-- Every app log line with its topic.
SELECT body, agent, received_at,
       CASE WHEN contains(body, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic
FROM app_log_lines
