-- What each view reads directly.
SELECT DISTINCT view_id,
       if(contains(name, '.'), name, concat_ws('.', nullif(dataset, ''), name)) AS table_id
FROM current_views
JOIN text_templates ON query_text = view_sql
JOIN template_table_names USING (fingerprint)
WHERE access = 'READ'
