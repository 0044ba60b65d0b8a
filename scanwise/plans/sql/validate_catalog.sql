WITH t AS (
    SELECT snapshot_id, lower(dataset || '.' || table_name) AS table_id,
           count(DISTINCT (dataset, table_name)) AS spellings,
           flatten(list(list_append(coalesce(cluster_columns, []), partition_column))) AS layout
    FROM catalog_tables
    GROUP BY ALL),
c AS (
    SELECT snapshot_id, lower(dataset || '.' || table_name) AS table_id,
           list(lower(column_name)) AS names, list_sort(list(DISTINCT ordinal)) AS ordinals
    FROM catalog_columns
    GROUP BY ALL)
SELECT *
FROM (SELECT snapshot_id, table_id, unnest([
          if(names IS NULL, 'NO_COLUMNS', NULL),
          if(spellings IS NULL, 'ORPHAN_COLUMNS', NULL),
          if(spellings > 1, 'CASE_CLASH', NULL),
          if(ordinals <> generate_series(1, len(ordinals)), 'ORDINAL_GAP', NULL),
          if(NOT list_has_all(names, [lower(name) FOR name IN layout IF name <> '']),
             'UNKNOWN_LAYOUT_COLUMN', NULL)]) AS problem
      FROM t FULL JOIN c USING (snapshot_id, table_id))
WHERE problem IS NOT NULL
