WITH hashed AS (
    SELECT table_id, dense_rank() OVER (ORDER BY snapshot_id DESC) AS age,
           md5(to_json({'created_at': epoch_us(created_at), 'size_bytes': size_bytes,
                        'partition_column': partition_column,
                        'cluster_columns': cluster_columns})::VARCHAR) AS content_md5
    FROM table_listings)
SELECT table_id,
       CASE WHEN p.content_md5 IS NULL THEN 'ADDED' WHEN c.content_md5 IS NULL THEN 'REMOVED'
            WHEN p.content_md5 = c.content_md5 THEN 'UNCHANGED' ELSE 'CHANGED' END AS change,
       p.content_md5 AS previous_md5, c.content_md5 AS current_md5
FROM (SELECT * FROM hashed WHERE age = 2) p
FULL JOIN (SELECT * FROM hashed WHERE age = 1) c USING (table_id)
