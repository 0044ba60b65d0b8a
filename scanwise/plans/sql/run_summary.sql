WITH runs AS (
    SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (level = 'ERROR') AS error_lines,
           arg_max(message, line_no)
               FILTER (message[:15] IN ('Status: SUCCESS', 'Status: FAILURE')) AS verdict
    FROM run_messages
    GROUP BY ALL)
SELECT run_id, coalesce(verdict[9:15], 'INCOMPLETE') AS status,
       if(status = 'FAILURE', nullif(regexp_extract(verdict, '(?s) failed at step (.*)', 1), ''),
          NULL) AS failed_step,
       first_ts, last_ts, date_diff('second', first_ts, last_ts) AS seconds, error_lines
FROM runs
