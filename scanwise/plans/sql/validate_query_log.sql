WITH checked AS (
    SELECT job_id, batch_id, copies, unnest([
        if(window_start IS NULL, 'UNKNOWN_BATCH', NULL),
        if(status NOT IN ('OK', 'FAILED', 'RUNNING'), 'BAD_STATUS', NULL),
        if(duration_ms < 0 OR bytes_scanned < 0, 'NEGATIVE_MEASURE', NULL),
        if(labels_json IS NOT NULL AND labels_json NOT IN (SELECT * FROM label_objects),
           'BAD_LABELS', NULL),
        if(start_ts < window_start, 'LATE', NULL),
        if(start_ts >= window_end, 'AFTER_WINDOW', NULL),
        if(status = 'OK' AND (duration_ms IS NULL OR bytes_scanned IS NULL), 'MISSING_MEASURE', NULL),
        if(coalesce(query_text, '') = '', 'NO_TEXT', NULL),
        if(copies > 1, 'REPEATED', NULL)]) AS problem
    FROM (SELECT *, count(*) AS copies FROM query_log GROUP BY ALL)
    LEFT JOIN extract_batches USING (batch_id))
SELECT job_id, batch_id, problem,
       if(problem IN ('UNKNOWN_BATCH', 'BAD_STATUS', 'NEGATIVE_MEASURE', 'BAD_LABELS'),
          'ERROR', 'WARNING') AS severity, copies
FROM checked
WHERE problem IS NOT NULL
