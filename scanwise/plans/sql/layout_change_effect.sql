WITH changes AS (
    SELECT table_id, snapshot_id, lag(extracted_at) OVER w AS old_at, extracted_at AS new_at
    FROM table_listings JOIN extract_batches ON batch_id = snapshot_id
    WINDOW w AS (PARTITION BY table_id ORDER BY snapshot_id)
    QUALIFY old_at IS NOT NULL AND (partition_column IS DISTINCT FROM lag(partition_column) OVER w
                                    OR cluster_columns <> lag(cluster_columns) OVER w)),
scans AS (
    SELECT c.table_id, snapshot_id,
           if(start_ts >= old_at - INTERVAL 14 DAYS AND start_ts < old_at, bytes_scanned, NULL) AS earlier,
           if(start_ts >= new_at AND start_ts < new_at + INTERVAL 14 DAYS, bytes_scanned, NULL) AS later
    FROM changes c LEFT JOIN ok_refs r ON r.table_id = c.table_id AND access = 'READ')
SELECT table_id, snapshot_id, count(earlier) AS jobs_before, count(later) AS jobs_after,
       avg(earlier) AS mean_bytes_before, avg(later) AS mean_bytes_after
FROM scans
GROUP BY ALL
