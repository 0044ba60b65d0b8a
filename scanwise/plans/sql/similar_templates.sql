WITH triples AS (
    SELECT *, count(*) OVER (PARTITION BY fingerprint) AS size
    FROM (SELECT DISTINCT fingerprint, concat_ws(' ', token, after1, after2) AS triple
          FROM template_tokens WHERE after2 <> '')),
placed AS (
    SELECT *
    FROM (SELECT DISTINCT default_dataset, fingerprint FROM ok_jobs) JOIN triples USING (fingerprint))
SELECT default_dataset, a.fingerprint AS fingerprint_a, b.fingerprint AS fingerprint_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM placed a JOIN placed b USING (default_dataset, triple)
WHERE a.fingerprint < b.fingerprint
GROUP BY default_dataset, a.fingerprint, b.fingerprint, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
