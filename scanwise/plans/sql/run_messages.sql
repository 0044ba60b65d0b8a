-- The well-formed run log lines, with their line numbers.
SELECT run_id, line_no, try_strptime(line[2:20], '%Y-%m-%d %H:%M:%S') AS ts,
       split_part(line[24:], ']', 1) AS level, line[26 + length(level):] AS message
FROM run_log_lines
WHERE regexp_matches(line, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] \[(INFO|ERROR|DEBUG|WARNING)\] ')
  AND ts IS NOT NULL
