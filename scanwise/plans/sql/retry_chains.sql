WITH marked AS (
    SELECT *, lag(status) OVER w = 'FAILED'
              AND start_ts <= lag(start_ts) OVER w + INTERVAL 600 SECONDS AS is_retry
    FROM current_jobs
    WHERE query_text IS NOT NULL
    WINDOW w AS (PARTITION BY user_name, query_text ORDER BY start_ts, job_id)),
numbered AS (
    SELECT *, count(*) FILTER (is_retry IS NOT TRUE)
                  OVER (PARTITION BY user_name, query_text ORDER BY start_ts, job_id) AS chain
    FROM marked)
SELECT first(job_id ORDER BY start_ts, job_id) AS first_job_id, user_name, min(start_ts) AS first_ts,
       count(*) AS attempts, last(status ORDER BY start_ts, job_id) AS final_status,
       sum(if(status = 'FAILED', bytes, 0))::BIGINT AS wasted_bytes
FROM numbered
GROUP BY user_name, query_text, chain
HAVING attempts >= 2
