SELECT job_id, keyword, kind FROM shaped_jobs
