WITH marked AS (
    SELECT *, start_ts > INTERVAL 300 SECONDS
                         + lag(start_ts) OVER (PARTITION BY user_name ORDER BY start_ts) AS opens
    FROM (SELECT DISTINCT job_id, user_name, start_ts FROM query_log WHERE status = 'FAILED')),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY start_ts) AS burst
    FROM marked)
SELECT user_name, min(start_ts) AS first_ts, max(start_ts) AS last_ts, count(*) AS failures
FROM numbered
GROUP BY user_name, burst
HAVING failures >= 3
