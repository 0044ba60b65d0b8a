WITH seen AS (
    SELECT nullif(lower(default_dataset), '') AS default_dataset, fingerprint,
           min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, kind
    FROM query_log JOIN text_templates USING (query_text)
    GROUP BY ALL),
reading AS (
    SELECT DISTINCT s.*,
           if(contains(name, '.'), name, coalesce(default_dataset || '.', '') || name) AS table_id
    FROM seen s LEFT JOIN template_table_names n ON n.fingerprint = s.fingerprint AND access = 'READ')
SELECT * EXCLUDE (table_id), coalesce(string_agg(table_id, ',' ORDER BY table_id), '') AS tables_read
FROM reading
GROUP BY ALL
