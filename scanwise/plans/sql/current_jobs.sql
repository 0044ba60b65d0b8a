-- Each job's row from the newest batch that saw it.
SELECT * REPLACE (nullif(lower(default_dataset), '') AS default_dataset),
       start_ts + to_microseconds(duration_ms * 1000) AS end_ts,
       start_ts::DATE AS day,
       coalesce(bytes_scanned, 0) AS bytes
FROM query_log
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY batch_id DESC) = 1
