SELECT source_table, batch_id, count(*) AS row_count,
       coalesce(sum(number), 0)::BIGINT AS number_total,
       coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes, count(*) - count(text) AS null_texts
FROM (SELECT 'query_log' AS source_table, batch_id, bytes_scanned AS number, query_text AS text
      FROM query_log
      UNION ALL SELECT 'catalog_tables', snapshot_id, size_bytes, to_json(cluster_columns)::VARCHAR
                FROM catalog_tables
      UNION ALL SELECT 'catalog_columns', snapshot_id, ordinal, column_name FROM catalog_columns)
GROUP BY ALL
