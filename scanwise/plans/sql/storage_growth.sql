SELECT dataset, snapshot_id, table_count, total_bytes,
       total_bytes - lag(total_bytes) OVER w AS change_bytes,
       if(extracted_at > lag(extracted_at) OVER w,
          change_bytes / ((epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER w)) / 86400e6),
          NULL) AS bytes_per_day
FROM (SELECT dataset, snapshot_id, count(*) AS table_count,
             coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
      FROM table_listings GROUP BY ALL)
LEFT JOIN extract_batches ON batch_id = snapshot_id
WINDOW w AS (PARTITION BY dataset ORDER BY snapshot_id)
