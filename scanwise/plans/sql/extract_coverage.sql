WITH sightings AS (
    SELECT *, batch_id = min(batch_id) OVER (PARTITION BY job_id) AS is_new,
           outcome IS DISTINCT FROM lag(outcome, 1, outcome)
               OVER (PARTITION BY job_id ORDER BY batch_id) AS is_restated
    FROM (SELECT DISTINCT job_id, batch_id, start_ts, (status, duration_ms, bytes_scanned) AS outcome
          FROM query_log))
SELECT batch_id, count(job_id) AS jobs, count(*) FILTER (is_new) AS new_jobs,
       count(*) FILTER (is_restated) AS restated_jobs,
       count(*) FILTER (is_new AND start_ts < window_start) AS late_jobs,
       greatest(ceil(max(epoch_us(window_start) - epoch_us(start_ts)) FILTER (is_new) / 1e6), 0)::BIGINT
           AS max_lateness_seconds
FROM sightings FULL JOIN extract_batches USING (batch_id)
GROUP BY ALL
