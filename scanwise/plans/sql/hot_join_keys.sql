SELECT left_table, left_column, right_table, right_column, count(*) AS jobs,
       count(DISTINCT user_name) AS users, count(DISTINCT fingerprint) AS templates,
       sum(bytes)::BIGINT AS evidence_bytes, l.dataset <> r.dataset AS cross_dataset
FROM join_pairs
JOIN ok_jobs USING (job_id)
JOIN current_tables l ON l.table_id = left_table
JOIN current_tables r ON r.table_id = right_table
GROUP BY ALL
