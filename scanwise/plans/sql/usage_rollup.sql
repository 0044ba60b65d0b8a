SELECT bit_count(grouping(day, default_dataset, user_name))::INT AS level,
       day, default_dataset, user_name, count(*) AS jobs,
       count(*) FILTER (status = 'FAILED') AS failures, sum(bytes)::BIGINT AS total_bytes,
       sum(coalesce(duration_ms, 0))::BIGINT AS total_duration_ms
FROM current_jobs
GROUP BY ROLLUP (day, default_dataset, user_name)
HAVING jobs > 0
