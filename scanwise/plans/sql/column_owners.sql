-- Per job, the columns that exactly one of the tables it reads has.
SELECT job_id, column_name, min(table_id) AS table_id
FROM table_refs JOIN current_columns USING (table_id)
WHERE access = 'READ'
GROUP BY ALL
HAVING count(*) = 1
