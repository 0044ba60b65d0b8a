-- The label texts that are well-formed JSON objects.
SELECT DISTINCT labels_json
FROM query_log
WHERE CASE WHEN json_valid(labels_json) THEN json_type(labels_json) = 'OBJECT' END
