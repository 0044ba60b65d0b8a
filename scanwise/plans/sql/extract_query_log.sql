SELECT * FROM query_log WHERE start_ts >= '2024-01-01' AND start_ts < '2024-01-31'
