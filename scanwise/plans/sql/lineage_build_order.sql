WITH RECURSIVE grouped AS (
    SELECT table_id, min(mate) AS group_id, count(*) AS group_size
    FROM ((SELECT source_table AS table_id, target_table AS mate FROM lineage_impact
           INTERSECT SELECT target_table, source_table FROM lineage_impact)
          UNION SELECT source_table, source_table FROM table_lineage
          UNION SELECT target_table, target_table FROM table_lineage)
    GROUP BY ALL),
feeds AS (
    SELECT DISTINCT s.group_id AS upstream, t.group_id AS downstream
    FROM table_lineage
    JOIN grouped s ON s.table_id = source_table
    JOIN grouped t ON t.table_id = target_table
    WHERE s.group_id <> t.group_id),
waves AS (
    SELECT group_id, 0 AS wave FROM grouped
    UNION
    SELECT downstream, wave + 1 FROM waves JOIN feeds ON upstream = group_id)
SELECT table_id, group_id, group_size, max(wave) AS wave
FROM grouped JOIN waves USING (group_id)
GROUP BY ALL
