WITH single AS (
    SELECT table_id, bytes, start_ts
    FROM ok_refs
    WHERE access = 'READ' AND bytes_scanned IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY job_id) = 1),
dated AS (
    SELECT extracted_at, max(snapshot_id) AS snapshot_id
    FROM catalog_tables JOIN extract_batches ON batch_id = snapshot_id
    GROUP BY ALL)
SELECT table_id, count(*) AS jobs, count(*) FILTER (5 * bytes >= 4 * size_bytes) AS full_scans,
       avg(bytes / size_bytes) AS mean_share
FROM single
ASOF JOIN dated ON start_ts >= extracted_at
JOIN table_listings USING (table_id, snapshot_id)
WHERE size_bytes > 0
GROUP BY ALL
