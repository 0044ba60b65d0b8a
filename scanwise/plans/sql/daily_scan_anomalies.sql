WITH days AS (
    SELECT default_dataset, day, sum(bytes)::BIGINT AS total_bytes,
           first(user_name ORDER BY bytes DESC, user_name) AS top_user,
           max(bytes)::BIGINT AS top_user_bytes
    FROM (SELECT default_dataset, day, user_name, sum(bytes) AS bytes FROM current_jobs GROUP BY ALL)
    GROUP BY ALL)
SELECT d.default_dataset, d.day, d.total_bytes,
       list_sort(list(h.total_bytes))[(count(*) + 1) // 2] AS usual_bytes,
       count(*) AS history_days, d.top_user, d.top_user_bytes
FROM days d
JOIN days h ON h.default_dataset IS NOT DISTINCT FROM d.default_dataset
           AND d.day - h.day BETWEEN 1 AND 28
GROUP BY d.default_dataset, d.day, d.total_bytes, d.top_user, d.top_user_bytes
HAVING history_days >= 7 AND usual_bytes > 0 AND d.total_bytes > 5 * usual_bytes
