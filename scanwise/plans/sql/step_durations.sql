SELECT run_id, words[2]::INT AS step,
       max(try_cast(words[5] AS BIGINT)) AS seconds, bool_or(words[3] = 'failed') AS failed
FROM (SELECT run_id, string_split(message, ' ') AS words
      FROM run_messages
      WHERE regexp_full_match(
          message, 'Step \d{1,9} (completed in \d{1,9} seconds|failed with exit code \d{1,9})'))
GROUP BY ALL
