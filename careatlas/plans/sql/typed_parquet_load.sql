SELECT update_id, file_date::VARCHAR AS file_date, received_at, nullif(npi, '') AS npi,
    nullif(entity_type_code, '') AS entity_type_code, nullif(postal_code, '') AS postal_code
FROM update_rows
