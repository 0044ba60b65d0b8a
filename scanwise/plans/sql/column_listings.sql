-- One normalised row per column and snapshot.
SELECT snapshot_id, lower(dataset || '.' || table_name) AS table_id,
       lower(c.column_name) AS column_name, ordinal, lower(c.data_type) AS data_type
FROM catalog_columns c
QUALIFY row_number() OVER (PARTITION BY snapshot_id, table_id, lower(c.column_name)
                           ORDER BY ordinal, lower(c.data_type)) = 1
