-- The table names that each template reads and writes, cut to their last two segments.
WITH RECURSIVE names AS (SELECT * FROM template_tokens WHERE is_name),
from_list AS (
    SELECT n.*
    FROM template_tokens f JOIN names n ON n.fingerprint = f.fingerprint AND n.place = f.place + 1
    WHERE f.token = 'from' AND NOT (f.before3 = 'extract' AND f.before2 = '(')
    UNION
    SELECT n.*
    FROM from_list l JOIN names n ON n.fingerprint = l.fingerprint AND n.place = l.place + CASE
        WHEN l.after1 = ',' THEN 2
        WHEN l.after2 = ',' AND regexp_full_match(l.after1, '[a-z_][a-z0-9_.]*') THEN 3
        WHEN l.after3 = ',' AND l.after1 = 'as'
             AND regexp_full_match(l.after2, '[a-z_][a-z0-9_.]*') THEN 4 END),
read AS (
    SELECT fingerprint, token FROM from_list
    UNION SELECT fingerprint, token FROM names WHERE before1 IN ('join', 'using')
    EXCEPT SELECT fingerprint, token FROM names
           WHERE before1 IN ('with', ',') AND after1 = 'as' AND after2 = '('),
openings AS (
    SELECT DISTINCT fingerprint, regexp_extract(template || ' ',
        '^(insert into|update|delete from|merge into'
        || '|create (or replace )?(table|view)( if not exists)?) ') AS opening
    FROM text_templates),
written AS (
    SELECT fingerprint, token FROM openings JOIN names USING (fingerprint)
    WHERE opening <> '' AND place = len(string_split(opening, ' ')))
SELECT fingerprint, access, regexp_extract(token, '([^.]*\.)?[^.]*$') AS name
FROM (SELECT *, 'READ' AS access FROM read UNION ALL SELECT *, 'WRITE' FROM written)
