SELECT *, row_number() OVER (PARTITION BY rule ORDER BY evidence_bytes DESC, target, detail) AS rank
FROM (SELECT 'UNUSED_TABLE' AS rule, table_id AS target,
             if(write_only, 'write_only', 'unused') AS detail, evidence_bytes
      FROM rec_unused_tables
      UNION ALL SELECT 'PARTITION', table_id, column_name, evidence_bytes FROM rec_partitioning
      UNION ALL SELECT 'CLUSTER', table_id, cluster_by, evidence_bytes FROM rec_clustering
      UNION ALL SELECT 'MATERIALIZE', fingerprint, coalesce(default_dataset, ''), evidence_bytes
                FROM rec_materialization
      UNION ALL SELECT 'REWRITE', fingerprint, pattern, evidence_bytes FROM rec_rewrites)
