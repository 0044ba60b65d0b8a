SELECT table_id, fingerprint, partition_column, count(*) AS jobs,
       sum(bytes)::BIGINT AS evidence_bytes, min(job_id) AS example_job_id
FROM ok_refs
JOIN current_tables USING (table_id)
JOIN current_columns USING (table_id)
ANTI JOIN (SELECT * FROM predicate_columns WHERE op <> 'LIKE') USING (job_id, table_id, column_name)
WHERE access = 'READ' AND column_name = partition_column
GROUP BY ALL
