WITH files AS (
    SELECT file_date, count(DISTINCT update_id) AS records, count(*) - records AS repeats,
        count(DISTINCT update_id) FILTER (received_at::DATE - file_date > 7) AS late_records,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM provider_updates GROUP BY file_date
)
SELECT *, coalesce((file_date - lag(file_date) OVER (ORDER BY file_date) - 1) // 7, 0) AS weeks_missing_before,
    CASE late_records WHEN 0 THEN 'on_time' WHEN records THEN 'late' ELSE 'partly_late' END AS status
FROM files
