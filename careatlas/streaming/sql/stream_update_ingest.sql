SELECT DISTINCT update_id, npi, file_date, received_at, (received_at::DATE - file_date)::INT AS delay_days,
    delay_days > 7 AS is_late
FROM provider_updates
