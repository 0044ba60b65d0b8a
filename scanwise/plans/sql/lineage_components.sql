WITH RECURSIVE ties AS (
    SELECT source_table AS one, target_table AS other FROM table_lineage
    UNION SELECT target_table, source_table FROM table_lineage),
labelled (table_id, component_id) USING KEY (table_id) AS (
    SELECT table_id, table_id FROM (SELECT table_id FROM current_tables UNION SELECT one FROM ties)
    UNION ALL
    SELECT other, min(l.component_id)
    FROM labelled l
    JOIN ties ON one = l.table_id
    JOIN recurring.labelled k ON k.table_id = other AND l.component_id < k.component_id
    GROUP BY other)
SELECT table_id, component_id, count(*) OVER w AS component_tables,
       coalesce(sum(size_bytes) OVER w, 0)::BIGINT AS component_bytes
FROM labelled LEFT JOIN current_tables USING (table_id)
WINDOW w AS (PARTITION BY component_id)
