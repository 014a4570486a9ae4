SELECT npi, file_date, update_id, entity_type_code, organization_name, last_name, address_line_1, postal_code,
    last_update_date
FROM current_records
