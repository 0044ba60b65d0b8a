WITH writes AS (
    SELECT * FROM shaped_jobs JOIN table_refs USING (job_id)
    WHERE access = 'WRITE' AND duration_ms > 0)
SELECT a.job_id AS job_a, b.job_id AS job_b, table_id,
       epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts)) AS overlap_us,
       a.fingerprint = b.fingerprint AS same_template, 'FAILED' IN (a.status, b.status) AS any_failed
FROM writes a JOIN writes b USING (table_id)
WHERE a.job_id < b.job_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
