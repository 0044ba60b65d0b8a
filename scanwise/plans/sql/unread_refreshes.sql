WITH touches AS (
    SELECT table_id, job_id, start_ts, bytes, bool_or(access = 'WRITE') AS is_write
    FROM ok_refs
    WHERE resolved
    GROUP BY ALL)
SELECT table_id, count(*) FILTER (is_write) AS writes, count(*) FILTER (NOT is_write) AS reads,
       count(*) FILTER (unread) AS unread_writes,
       (sum(bytes) FILTER (unread))::BIGINT AS evidence_bytes
FROM (SELECT *, is_write AND lead(is_write) OVER (PARTITION BY table_id
                                                  ORDER BY start_ts, job_id) AS unread
      FROM touches)
GROUP BY ALL
HAVING unread_writes > 0
