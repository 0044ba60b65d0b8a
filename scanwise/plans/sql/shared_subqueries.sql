WITH nested AS (
    SELECT *, sum(CASE token WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END)
                  OVER (PARTITION BY fingerprint ORDER BY place) AS depth
    FROM template_tokens),
spans AS (
    SELECT o.fingerprint, o.place AS opened, min(c.place) AS closed
    FROM nested o JOIN nested c ON c.fingerprint = o.fingerprint AND c.depth = o.depth - 1
    WHERE o.token = '(' AND o.after1 = 'select' AND c.place > o.place
    GROUP BY ALL),
found AS (
    SELECT DISTINCT fingerprint, string_agg(token, ' ' ORDER BY place) AS subquery
    FROM spans JOIN template_tokens USING (fingerprint)
    WHERE place > opened AND place < closed
    GROUP BY fingerprint, opened)
SELECT default_dataset, subquery, count(DISTINCT fingerprint) AS templates, count(*) AS jobs,
       sum(bytes)::BIGINT AS evidence_bytes
FROM ok_jobs JOIN found USING (fingerprint)
GROUP BY ALL
HAVING templates >= 2
