WITH RECURSIVE reach (source_table, target_table, hops) USING KEY (source_table, target_table) AS (
    SELECT source_table, target_table, 1 FROM table_lineage
    UNION ALL
    SELECT DISTINCT r.source_table, l.target_table, r.hops + 1
    FROM reach r
    JOIN table_lineage l ON l.source_table = r.target_table
    ANTI JOIN recurring.reach k ON k.source_table = r.source_table AND k.target_table = l.target_table
    WHERE r.source_table <> l.target_table)
SELECT * FROM reach
