WITH used AS (
    SELECT *, lag(start_ts) OVER (PARTITION BY default_dataset, query_text
                                  ORDER BY start_ts, job_id) AS previous_ts
    FROM ok_jobs
    WHERE kind = 'QUERY' AND job_id IN (SELECT job_id FROM table_refs WHERE access = 'READ')),
outdated AS (
    SELECT u.job_id
    FROM used u
    JOIN table_refs r ON r.job_id = u.job_id AND r.access = 'READ'
    JOIN ok_refs w ON w.table_id = r.table_id AND w.access = 'WRITE'
    WHERE w.start_ts BETWEEN u.previous_ts AND u.start_ts)
SELECT default_dataset, fingerprint, count(*) AS runs, count(*) FILTER (redundant) AS reruns,
       (sum(bytes) FILTER (redundant))::BIGINT AS evidence_bytes
FROM (SELECT *, start_ts <= previous_ts + INTERVAL 86400 SECONDS
                AND job_id NOT IN (SELECT job_id FROM outdated) AS redundant
      FROM used)
GROUP BY ALL
HAVING reruns > 0
