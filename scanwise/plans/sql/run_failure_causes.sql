WITH first_errors AS (
    SELECT *, regexp_extract(message, ' failed with exit code \d{1,9}$') AS ending
    FROM run_messages
    WHERE level = 'ERROR'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no) = 1),
banners AS (
    SELECT run_id, line_no, split_part(message, ' ', 2)::INT AS step
    FROM run_messages
    WHERE regexp_matches(message, '^STEP \d{1,9} of 7:'))
SELECT coalesce(b.step, 0) AS step, left(message, length(message) - length(ending)) AS cause,
       try_cast(string_split(ending, ' ')[-1] AS INT) AS exit_code, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS masked_runs, max(ts) AS last_ts
FROM first_errors e
ASOF LEFT JOIN banners b ON b.run_id = e.run_id AND e.line_no > b.line_no
JOIN run_summary s ON s.run_id = e.run_id
GROUP BY ALL
