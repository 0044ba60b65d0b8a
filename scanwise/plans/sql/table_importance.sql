-- Sums the first 300 terms of the series; each term is at most half of the one before.
WITH RECURSIVE demands AS (
    SELECT table_id, count(*) FILTER (kind = 'QUERY' AND access = 'READ') AS demand
    FROM current_tables LEFT JOIN ok_refs USING (table_id)
    GROUP BY ALL),
links AS (
    SELECT source_table, target_table, 0.5 / count(*) OVER (PARTITION BY target_table) AS share
    FROM table_lineage
    WHERE source_table IN (SELECT table_id FROM current_tables)
      AND target_table IN (SELECT table_id FROM current_tables)),
terms AS (
    SELECT table_id, demand::DOUBLE AS amount, 0 AS hops FROM demands
    UNION ALL
    SELECT source_table, sum(amount * share), hops + 1
    FROM terms JOIN links ON target_table = table_id
    WHERE hops < 300
    GROUP BY source_table, hops)
SELECT table_id, demand, sum(amount) AS score
FROM demands JOIN terms USING (table_id)
GROUP BY ALL
