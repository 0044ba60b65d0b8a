WITH gaps AS (
    SELECT user_name, default_dataset, fingerprint,
           (epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (w ORDER BY start_ts)) + 30000000)
               // 60000000 AS period_minutes,
           count(*) OVER w AS runs, max(start_ts) OVER w AS last_ts,
           (sum(bytes) OVER w)::BIGINT AS total_bytes
    FROM ok_jobs
    WHERE query_text IS NOT NULL
    WINDOW w AS (PARTITION BY user_name, default_dataset, fingerprint))
SELECT user_name, default_dataset, fingerprint, period_minutes, count(*) AS on_period, runs,
       last_ts, total_bytes
FROM gaps
WHERE period_minutes > 0 AND runs >= 6
GROUP BY ALL
HAVING 100 * on_period >= 60 * (runs - 1)
