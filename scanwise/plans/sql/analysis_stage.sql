SELECT job_id, fingerprint, kind,
       (SELECT count(*) FROM table_refs WHERE job_id = j.job_id AND access = 'READ') AS tables_read,
       (SELECT count(*) FROM table_refs WHERE job_id = j.job_id AND access = 'WRITE')
           AS tables_written,
       (SELECT count(*) FROM table_refs WHERE job_id = j.job_id AND NOT resolved) AS unresolved,
       (SELECT count(*) FROM predicate_columns WHERE job_id = j.job_id) AS predicates,
       (SELECT count(*) FROM join_pairs WHERE job_id = j.job_id) AS joins,
       (SELECT coalesce(string_agg(pattern, ',' ORDER BY pattern), '')
        FROM anti_patterns WHERE job_id = j.job_id) AS patterns
FROM shaped_jobs j
