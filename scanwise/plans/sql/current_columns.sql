-- The columns of the tables of the newest snapshot.
SELECT * EXCLUDE (snapshot_id)
FROM column_listings SEMI JOIN current_tables USING (table_id)
WHERE snapshot_id = (SELECT max(snapshot_id) FROM catalog_tables)
