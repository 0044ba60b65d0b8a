WITH timed AS (
    SELECT date_trunc('week', first_ts)::DATE AS week, step, count(*) AS runs,
           count(*) FILTER (failed) AS failures,
           list_sort(list(d.seconds) FILTER (NOT failed AND d.seconds IS NOT NULL)) AS times
    FROM step_durations d JOIN run_summary USING (run_id)
    GROUP BY ALL),
weeks AS (
    SELECT week, step, runs, failures, times[(len(times) + 1) // 2] AS median_seconds,
           times[(95 * len(times) + 99) // 100] AS p95_seconds
    FROM timed)
SELECT w.*, w.median_seconds - p.median_seconds AS median_change
FROM weeks w LEFT JOIN weeks p ON p.step = w.step AND p.week = w.week - 7
