WITH RECURSIVE items AS (
    SELECT job_id, table_id, bytes, count(*) OVER (PARTITION BY table_id) AS reads
    FROM ok_refs
    WHERE access = 'READ' AND resolved),
subsets AS (
    SELECT job_id, [table_id] AS members, bytes, reads FROM items
    UNION ALL
    SELECT job_id, list_append(members, table_id), s.bytes, greatest(s.reads, i.reads)
    FROM subsets s JOIN items i USING (job_id)
    WHERE table_id > members[-1] AND len(members) < 4)
SELECT array_to_string(members, ',') AS table_set, len(members)::INT AS set_size, count(*) AS jobs,
       sum(bytes)::BIGINT AS evidence_bytes, count(*) / max(reads) AS cohesion
FROM subsets
WHERE len(members) >= 2
GROUP BY members
HAVING jobs >= 20
