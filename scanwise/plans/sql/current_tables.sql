-- The tables of the newest snapshot.
SELECT * EXCLUDE (snapshot_id)
FROM table_listings
WHERE snapshot_id = (SELECT max(snapshot_id) FROM catalog_tables)
