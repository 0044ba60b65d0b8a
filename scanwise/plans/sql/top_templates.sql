SELECT fingerprint, template, count(*) AS runs, count(DISTINCT user_name) AS users,
       sum(bytes)::BIGINT AS total_bytes
FROM ok_jobs
WHERE query_text IS NOT NULL
GROUP BY ALL
ORDER BY total_bytes DESC, fingerprint
LIMIT 10
