WITH last_seen AS (
    SELECT table_id, column_name, max(snapshot_id) AS snapshot_id FROM column_listings GROUP BY ALL),
dropped AS (
    SELECT table_id, s.column_name, min(l.snapshot_id) AS batch_id
    FROM last_seen s JOIN column_listings l USING (table_id)
    WHERE l.snapshot_id > s.snapshot_id
    GROUP BY ALL)
SELECT table_id, column_name, extracted_at AS missing_since, count(job_id) AS reads,
       count(is_name) AS naming_jobs, count(is_name) FILTER (status = 'FAILED') AS failed_jobs,
       min(job_id) FILTER (is_name) AS example_job_id
FROM dropped
LEFT JOIN extract_batches USING (batch_id)
LEFT JOIN (SELECT table_id AS read_table, job_id, start_ts, status, fingerprint
           FROM table_refs JOIN shaped_jobs USING (job_id) WHERE access = 'READ')
    ON read_table = table_id AND start_ts >= extracted_at
LEFT JOIN (SELECT DISTINCT fingerprint, last_segment AS column_name, is_name
           FROM template_tokens WHERE is_name) USING (fingerprint, column_name)
GROUP BY ALL
