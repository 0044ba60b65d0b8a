WITH t AS (
    SELECT lower(dataset) AS dataset, lower(table_name) AS table_name, count(*) AS table_rows,
           max(size_bytes) AS size_bytes, max(lower(partition_column)) AS partition_column
    FROM catalog_tables
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM catalog_tables)
    GROUP BY ALL),
c AS (
    SELECT lower(dataset) AS dataset, lower(table_name) AS table_name, count(*) AS column_rows,
           array_to_string(list_sort(list(DISTINCT lower(column_name))), ',') AS column_names
    FROM catalog_columns
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM catalog_tables)
    GROUP BY ALL)
SELECT dataset, table_name, coalesce(table_rows, 0) AS table_rows,
       coalesce(column_rows, 0) AS column_rows, size_bytes, partition_column,
       coalesce(column_names, '') AS column_names
FROM t FULL JOIN c USING (dataset, table_name)
