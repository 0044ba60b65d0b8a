SELECT table_id, if(last_snapshot_id IS NULL, 'NEVER_LISTED', 'VANISHED') AS state,
       last_snapshot_id, count(*) AS jobs, count(*) FILTER (status = 'FAILED') AS failed_jobs,
       count(DISTINCT user_name) AS users, max(start_ts) AS last_ts
FROM (SELECT DISTINCT job_id, table_id FROM table_refs WHERE NOT resolved)
JOIN current_jobs USING (job_id)
LEFT JOIN (SELECT table_id, max(snapshot_id) AS last_snapshot_id
           FROM table_listings GROUP BY ALL) USING (table_id)
GROUP BY ALL
