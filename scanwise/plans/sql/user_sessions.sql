WITH marked AS (
    SELECT *, start_ts > INTERVAL 1800 SECONDS
                         + lag(start_ts) OVER (PARTITION BY user_name ORDER BY start_ts) AS opens
    FROM shaped_jobs),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY start_ts) AS session
    FROM marked)
SELECT user_name, min(start_ts) AS first_ts, max(start_ts) AS last_ts, count(*) AS jobs,
       count(*) FILTER (status = 'FAILED') AS failures, count(DISTINCT fingerprint) AS templates,
       sum(bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY user_name, session
