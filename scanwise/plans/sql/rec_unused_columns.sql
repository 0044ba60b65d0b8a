WITH reading AS (SELECT * FROM ok_refs WHERE access = 'READ'),
named AS (
    SELECT table_id, last_segment AS column_name
    FROM (SELECT DISTINCT table_id, fingerprint FROM reading) JOIN template_tokens USING (fingerprint)
    WHERE is_name),
counted AS (
    SELECT table_id, count(*) AS reads, count(pattern) AS star_reads
    FROM reading LEFT JOIN (SELECT * FROM anti_patterns WHERE pattern = 'SELECT_STAR') USING (job_id)
    GROUP BY ALL)
SELECT table_id, column_name, data_type, reads, star_reads
FROM current_columns JOIN counted USING (table_id) ANTI JOIN named USING (table_id, column_name)
