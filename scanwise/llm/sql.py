"""Brute-force DuckDB queries that compute two of the reports in ``jobs`` by enumerating every word n-gram."""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents)
), places AS (
    SELECT text_no, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT text_no, is_item, id, string_agg(word, ' ') OVER onward AS shingle
    FROM places
    WINDOW onward AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM shingles AS docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.text_no, docs.id, items.text_no, items.id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT text_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage
    FROM places
    WINDOW onward AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT text_no, place, word,
           place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) IS DISTINCT FROM doc_id AS repeated
    FROM passages
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY text_no ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (text_no)
GROUP BY text_no, doc_id
"""
