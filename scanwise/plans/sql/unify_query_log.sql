SELECT job_id, batch_id, user_name, default_dataset, start_ts, end_ts, day, duration_ms,
       bytes_scanned, status, query_text, labels
FROM current_jobs
LEFT JOIN (SELECT labels_json,
                  coalesce(string_agg(key || '=' || value, ',' ORDER BY key), '') AS labels
           FROM label_objects LEFT JOIN label_entries USING (labels_json)
           GROUP BY ALL) USING (labels_json)
