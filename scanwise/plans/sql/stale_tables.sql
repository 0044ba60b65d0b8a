WITH written AS (
    SELECT table_id, max(start_ts) AS ts,
           max(start_ts) FILTER (template LIKE 'create view %' OR template LIKE 'create or replace view %') AS view_ts
    FROM ok_refs WHERE access = 'WRITE' GROUP BY ALL),
queried AS (
    SELECT table_id, max(start_ts) AS ts FROM ok_refs WHERE access = 'READ' AND kind = 'QUERY' GROUP BY ALL)
SELECT target_table AS table_id, source_table, own.ts AS last_write_ts, upstream.ts AS source_write_ts,
       queried.ts AS last_query_ts
FROM table_lineage
JOIN written own ON own.table_id = target_table
JOIN written upstream ON upstream.table_id = source_table
JOIN queried ON queried.table_id = target_table
WHERE upstream.ts >= own.ts + INTERVAL 24 HOURS AND queried.ts > upstream.ts AND own.view_ts IS DISTINCT FROM own.ts
