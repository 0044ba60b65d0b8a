WITH snapshots AS (
    SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_snapshot,
           row_number() OVER (ORDER BY snapshot_id) AS place
    FROM (SELECT DISTINCT snapshot_id FROM catalog_tables)),
runs AS (
    SELECT *, place - row_number() OVER (
               PARTITION BY table_id, created_at, partition_column, cluster_columns
               ORDER BY place) AS run
    FROM table_listings JOIN snapshots USING (snapshot_id))
SELECT table_id, row_number() OVER (PARTITION BY table_id ORDER BY min(place))::INT AS version,
       min(snapshot_id) AS from_snapshot, last(next_snapshot ORDER BY place) AS to_snapshot,
       created_at, partition_column, cluster_columns,
       last(size_bytes ORDER BY place) AS last_size_bytes
FROM runs
GROUP BY table_id, created_at, partition_column, cluster_columns, run
