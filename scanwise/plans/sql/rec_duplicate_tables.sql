SELECT table_id, first(table_id) OVER w AS keeper_table, reads, first(reads) OVER w AS keeper_reads,
       size_bytes AS evidence_bytes
FROM unify_catalog JOIN table_usage USING (table_id)
WHERE size_bytes > 0 AND column_count > 0
WINDOW w AS (PARTITION BY dataset, column_list ORDER BY reads DESC, table_id)
QUALIFY table_id <> keeper_table
    AND 2 * size_bytes >= first(size_bytes) OVER w AND size_bytes <= 2 * first(size_bytes) OVER w
