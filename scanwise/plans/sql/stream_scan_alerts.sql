SELECT DISTINCT job_id, table_id, pattern, size_bytes
FROM query_log
JOIN text_templates USING (query_text)
JOIN template_patterns USING (fingerprint)
JOIN template_table_names USING (fingerprint)
JOIN current_tables
  ON table_id = if(contains(name, '.'), name, concat_ws('.', nullif(lower(default_dataset), ''), name))
WHERE status = 'OK' AND bytes_scanned >= 4294967296 AND access = 'READ' AND size_bytes >= 1073741824
