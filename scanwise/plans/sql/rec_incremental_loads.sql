WITH increments AS (
    SELECT table_id, first(column_name ORDER BY column_name IS DISTINCT FROM partition_column, ordinal,
                                                column_name) AS increment_column
    FROM current_tables JOIN current_columns USING (table_id)
    WHERE size_bytes >= 1073741824 AND (data_type = 'date' OR data_type LIKE 'timestamp%')
    GROUP BY ALL)
SELECT table_id, increment_column, count(*) AS rebuilds, sum(bytes)::BIGINT AS evidence_bytes,
       min(job_id) AS example_job_id
FROM ok_refs JOIN increments USING (table_id)
WHERE access = 'WRITE' AND template LIKE 'create or replace table %'
GROUP BY ALL
HAVING rebuilds >= 3
