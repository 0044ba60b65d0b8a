SELECT run_id, ts, level, message FROM run_messages
