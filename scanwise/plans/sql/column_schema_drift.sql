WITH steps AS (
    SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_snapshot
    FROM (SELECT DISTINCT snapshot_id FROM catalog_columns)),
earlier AS (
    SELECT next_snapshot AS snapshot_id, table_id, column_name, data_type AS old_type
    FROM column_listings JOIN steps USING (snapshot_id))
SELECT snapshot_id, table_id, column_name,
       CASE WHEN old_type IS NULL THEN 'ADDED' WHEN data_type IS NULL THEN 'DROPPED'
            ELSE 'RETYPED' END AS change, old_type, data_type AS new_type
FROM (SELECT * FROM earlier FULL JOIN column_listings USING (snapshot_id, table_id, column_name))
SEMI JOIN earlier USING (snapshot_id, table_id)
SEMI JOIN column_listings USING (snapshot_id, table_id)
WHERE old_type IS DISTINCT FROM data_type
