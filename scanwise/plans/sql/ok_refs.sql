-- Successful jobs, once per table that they read or write.
SELECT * FROM ok_jobs JOIN table_refs USING (job_id)
