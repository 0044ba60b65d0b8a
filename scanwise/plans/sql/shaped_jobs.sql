-- Current jobs with their template, fingerprint and kind.
SELECT j.*, template, fingerprint, keyword, kind
FROM current_jobs j JOIN text_templates t ON j.query_text IS NOT DISTINCT FROM t.query_text
