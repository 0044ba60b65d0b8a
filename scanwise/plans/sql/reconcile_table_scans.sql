WITH recent AS (
    SELECT job_id FROM current_jobs WHERE status = 'OK' AND start_ts >= '2024-01-01' AND start_ts < '2024-01-31'),
named AS (SELECT job_id, table_id, true AS is_named FROM table_refs JOIN recent USING (job_id) WHERE access = 'READ'),
scanned AS (
    SELECT job_id, lower(dataset || '.' || table_name) AS table_id, coalesce(max(table_bytes), 0) AS bytes
    FROM job_table_scans JOIN recent USING (job_id) GROUP BY ALL)
SELECT table_id, count(bytes) FILTER (is_named) AS confirmed_jobs,
       count(is_named) FILTER (bytes IS NULL) AS unconfirmed_jobs,
       count(bytes) FILTER (is_named IS NULL) AS hidden_jobs,
       coalesce(sum(bytes) FILTER (is_named IS NULL), 0)::BIGINT AS hidden_bytes,
       hidden_jobs > 0 AND table_id IN (SELECT table_id FROM rec_unused_tables) AS wrongly_unused
FROM current_tables LEFT JOIN (named FULL JOIN scanned USING (job_id, table_id)) USING (table_id)
GROUP BY table_id
