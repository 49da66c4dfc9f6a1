-- App log lines kept by cleaning: start logs must look like JSON objects once
-- trimmed of characters up to U+0020, other logs must be non-blank.
SELECT body, agent, received_at
FROM app_log_lines
WHERE body IS NOT NULL
  AND CASE WHEN contains(body, '"en":"start"')
           THEN length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0
                AND starts_with(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '{')
                AND ends_with(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '}')
           ELSE length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0 END
