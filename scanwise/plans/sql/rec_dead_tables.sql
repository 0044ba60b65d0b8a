WITH RECURSIVE recent AS (
    SELECT * FROM ok_refs WHERE start_ts >= '2024-01-01' AND start_ts < '2024-01-31'),
needs AS (
    SELECT w.table_id AS consumer, r.table_id AS supplier
    FROM recent r JOIN recent w USING (job_id)
    WHERE r.access = 'READ' AND w.access = 'WRITE'
    UNION SELECT view_id, table_id FROM view_reads),
live AS (
    SELECT table_id FROM recent WHERE kind = 'QUERY' AND access = 'READ'
    UNION
    SELECT supplier FROM live JOIN needs ON consumer = table_id)
SELECT table_id, coalesce(size_bytes, 0) AS size_bytes, count(*) FILTER (access = 'READ') AS reads,
       count(*) FILTER (access = 'WRITE') AS writes,
       sum(if(access = 'WRITE', bytes, 0))::BIGINT AS refresh_bytes
FROM current_tables ANTI JOIN live USING (table_id) LEFT JOIN recent USING (table_id)
WHERE created_at < '2024-01-01'
GROUP BY ALL
