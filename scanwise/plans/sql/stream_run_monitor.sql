SELECT run_id,
       CASE WHEN status <> 'INCOMPLETE' THEN status
            WHEN last_ts + INTERVAL 3600 SECONDS < max(last_ts) OVER () THEN 'STALLED'
            ELSE 'RUNNING' END AS state,
       (SELECT coalesce(max(try_cast(regexp_extract(message, '^STEP (\d{1,9}) of 7:', 1) AS INT)), 0)
        FROM run_messages WHERE run_id = s.run_id) AS current_step,
       error_lines, last_ts
FROM run_summary s
