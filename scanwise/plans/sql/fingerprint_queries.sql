SELECT job_id, template, fingerprint FROM shaped_jobs
