-- The views of the newest snapshot whose definition is visible.
SELECT lower(dataset || '.' || table_name) AS view_id, lower(dataset) AS dataset, view_sql
FROM catalog_views
WHERE snapshot_id = (SELECT max(snapshot_id) FROM catalog_tables) AND view_sql IS NOT NULL
