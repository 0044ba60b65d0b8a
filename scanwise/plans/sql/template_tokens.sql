-- Every token of every template, with the three tokens before it and the four after it.
SELECT fingerprint, place, token, regexp_full_match(token, '[a-z_][a-z0-9_.]*') AS is_name,
       string_split(token, '.')[-1] AS last_segment,
       lag(token, 3, '') OVER w AS before3, lag(token, 2, '') OVER w AS before2,
       lag(token, 1, '') OVER w AS before1,
       lead(token, 1, '') OVER w AS after1, lead(token, 2, '') OVER w AS after2,
       lead(token, 3, '') OVER w AS after3, lead(token, 4, '') OVER w AS after4
FROM (SELECT fingerprint, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
      FROM (SELECT DISTINCT fingerprint, string_split(template, ' ') AS tokens FROM text_templates))
WINDOW w AS (PARTITION BY fingerprint ORDER BY place)
