-- The template, fingerprint and kind of every logged statement and view definition.
WITH texts AS (SELECT query_text FROM query_log UNION SELECT view_sql FROM catalog_views),
steps AS (
    SELECT query_text,
           regexp_replace(lower(query_text),
                          $$(?s)(')(?:[^']|'')*'|--[^\n]*|/\*.*?\*/$$, ' \1 ', 'g') AS bare,
           regexp_replace(bare, $$'|\b\d+(?:\.\d+)?\b$$, '?', 'g') AS masked,
           translate(masked, '"`;', '') AS unquoted,
           regexp_replace(unquoted, '(<=|>=|<>|!=|[=<>(),])', ' \1 ', 'g') AS spaced,
           trim(regexp_replace(spaced, '[[:space:]]+', ' ', 'g'), ' ') AS squeezed,
           regexp_replace(squeezed, '\bin \( [?, ]+\)', 'in ( ? )', 'g') AS template
    FROM texts)
SELECT query_text, template, md5(template) AS fingerprint,
       nullif(regexp_extract(template, '[a-z]+'), '') AS keyword,
       CASE WHEN keyword IN ('select', 'with') THEN 'QUERY'
            WHEN keyword IN ('insert', 'update', 'delete', 'merge') THEN 'DML'
            WHEN keyword IN ('create', 'alter', 'drop', 'truncate') THEN 'DDL'
            ELSE 'OTHER' END AS kind
FROM steps
