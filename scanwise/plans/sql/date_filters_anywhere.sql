-- Reads that compare the partition column with a date anywhere in their text. No other read can be bounded.
WITH reading AS (
    SELECT table_id, partition_column, day,
           regexp_replace(lower(query_text), $$(?s)('(?:[^']|'')*')|--[^\n]*|/\*.*?\*/$$, '\1 ', 'g')
               AS uncommented,
           regexp_extract_all(uncommented, '\b' || regexp_escape(partition_column)
               || $$\b\s*(?:>=|>|=|between)\s*(?:date|timestamp)?\s*'(\d{4}-\d\d-\d\d)$$, 1) AS bounds,
           day - list_min([try_cast(bound AS DATE) FOR bound IN bounds]) AS lookback
    FROM ok_refs JOIN current_tables USING (table_id)
    WHERE access = 'READ' AND partition_column IS NOT NULL)
SELECT table_id, partition_column, count(*) AS reads, count(lookback) AS filtered_reads,
       max(lookback)::INT AS max_lookback_days
FROM reading
GROUP BY ALL
