WITH versions AS (
    SELECT job_id, batch_id, (status, duration_ms, bytes_scanned) AS outcome,
           lag(outcome, 1, outcome) OVER (PARTITION BY job_id ORDER BY batch_id) AS earlier
    FROM query_log)
SELECT job_id, j.batch_id, min(v.batch_id) AS first_batch_id, start_ts, status, duration_ms,
       bytes_scanned, count(*) FILTER (outcome IS DISTINCT FROM earlier) AS revisions
FROM current_jobs j JOIN versions v USING (job_id)
GROUP BY ALL
