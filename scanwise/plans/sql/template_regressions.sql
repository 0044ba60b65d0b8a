WITH periods AS (
    SELECT default_dataset, fingerprint,
           list_sort(list(bytes) FILTER (start_ts < '2024-01-17')) AS earlier,
           list_sort(list(bytes) FILTER (start_ts >= '2024-01-17')) AS later
    FROM ok_jobs
    WHERE query_text IS NOT NULL AND bytes_scanned IS NOT NULL
      AND start_ts >= '2024-01-03' AND start_ts < '2024-01-31'
    GROUP BY ALL)
SELECT default_dataset, fingerprint, len(earlier) AS runs_before, len(later) AS runs_after,
       earlier[(runs_before + 1) // 2] AS median_before, later[(runs_after + 1) // 2] AS median_after,
       median_after / median_before AS ratio
FROM periods
WHERE runs_before >= 5 AND runs_after >= 5 AND median_before > 0
  AND median_after >= 2 * median_before
