SELECT date_trunc('month', start_ts)::DATE AS month, nullif(value, '') AS team, count(*) AS jobs,
       sum(bytes)::BIGINT AS total_bytes, sum(if(status = 'FAILED', bytes, 0))::BIGINT AS failed_bytes,
       sum(bytes) / nullif(sum(sum(bytes)) OVER (PARTITION BY month), 0) AS share
FROM current_jobs j LEFT JOIN label_entries e ON e.labels_json = j.labels_json AND key = 'team'
GROUP BY month, team
