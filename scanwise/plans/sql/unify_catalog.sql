SELECT t.*, count(column_name) AS column_count,
       coalesce(string_agg(column_name || ' ' || data_type, ';' ORDER BY ordinal, column_name), '')
           AS column_list
FROM current_tables t LEFT JOIN current_columns USING (table_id)
GROUP BY ALL
