SELECT job_id, batch_id, user_name, default_dataset, start_ts, end_ts, bytes_scanned, status
FROM current_jobs
