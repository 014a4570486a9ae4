SELECT (received_at::DATE - days_back::INT)::TIMESTAMP AS window_start, nullif(upper(trim(state, ' ')), '') AS state,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (received_at::DATE - file_date > 7) AS late_updates,
        max(file_date) AS latest_file_date
FROM (SELECT update_id, file_date, received_at, state, unnest(range(7)) AS days_back FROM update_rows)
GROUP BY 1, 2
