WITH RECURSIVE reach (view_id, table_id, depth) USING KEY (view_id, table_id) AS (
    SELECT view_id, table_id, 1 FROM view_reads
    UNION ALL
    SELECT DISTINCT r.view_id, v.table_id, r.depth + 1
    FROM reach r
    JOIN view_reads v ON v.view_id = r.table_id
    ANTI JOIN recurring.reach k ON k.view_id = r.view_id AND k.table_id = v.table_id)
SELECT view_id, table_id AS base_table, depth,
       table_id IN (SELECT table_id FROM current_tables) AS resolved
FROM reach
WHERE table_id NOT IN (SELECT view_id FROM current_views)
