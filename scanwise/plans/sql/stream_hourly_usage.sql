SELECT date_trunc('hour', start_ts) AS hour_start, default_dataset, count(*) AS jobs,
       count(*) FILTER (status = 'FAILED') AS failures,
       count(*) FILTER (status = 'RUNNING') AS running, sum(bytes)::BIGINT AS total_bytes
FROM current_jobs
GROUP BY ALL
