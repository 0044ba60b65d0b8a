SELECT if(snapshot_id = max(snapshot_id) OVER (), 'landing', 'archive') AS place, snapshot_id,
       dataset, table_name, created_at, size_bytes, partition_column,
       if(t.cluster_columns IS NULL, NULL,
          coalesce(list_aggregate(t.cluster_columns, 'string_agg', ','), '')) AS cluster_columns
FROM catalog_tables t
