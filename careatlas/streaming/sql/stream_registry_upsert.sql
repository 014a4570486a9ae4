SELECT npi, file_date, update_id, entity_type_code, organization_name, last_name, postal_code FROM current_records
