SELECT table_id, count(*) FILTER (access = 'READ') AS reads,
       count(*) FILTER (access = 'WRITE') AS writes,
       count(DISTINCT user_name) FILTER (access = 'READ') AS readers,
       max(start_ts) FILTER (access = 'READ') AS last_read_ts
FROM current_tables LEFT JOIN ok_refs USING (table_id)
GROUP BY ALL
