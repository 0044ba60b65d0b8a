-- One normalised row per table and snapshot.
SELECT snapshot_id, lower(t.dataset || '.' || t.table_name) AS table_id,
       lower(t.dataset) AS dataset, lower(t.table_name) AS table_name, created_at, size_bytes,
       nullif(lower(partition_column), '') AS partition_column,
       coalesce(lower(list_aggregate(cluster_columns, 'string_agg', ',')), '') AS cluster_columns
FROM catalog_tables t
QUALIFY row_number() OVER (PARTITION BY snapshot_id, table_id
                           ORDER BY t.dataset DESC, t.table_name DESC) = 1
