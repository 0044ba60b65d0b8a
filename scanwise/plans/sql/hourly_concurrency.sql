WITH pieces AS (
    SELECT hour_start, greatest(start_ts, hour_start) AS since,
           least(end_ts, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT start_ts, end_ts,
                 unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
          FROM current_jobs WHERE duration_ms > 0)),
levels AS (
    SELECT hour_start, sum(step) OVER (PARTITION BY hour_start ORDER BY instant) AS running
    FROM (SELECT hour_start, unnest([since, until]) AS instant, unnest([1, -1]) AS step FROM pieces))
SELECT hour_start, count(*) AS active_jobs, peak_jobs,
       sum(epoch_us(until) - epoch_us(since))::BIGINT AS busy_us
FROM pieces
JOIN (SELECT hour_start, max(running)::BIGINT AS peak_jobs FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY ALL
