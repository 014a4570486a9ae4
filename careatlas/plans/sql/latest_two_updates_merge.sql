SELECT npi,
    CASE WHEN file_date IS NULL THEN 'kept' WHEN npi IN (SELECT npi FROM providers) THEN 'updated' ELSE 'inserted' END
        AS action,
    file_date, entity_type_code, organization_name, last_name, address_line_1, postal_code, last_update_date
FROM dated_records
WHERE file_date IS NULL OR file_date IN (SELECT DISTINCT file_date FROM provider_updates ORDER BY 1 DESC LIMIT 2)
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY file_date DESC NULLS LAST) = 1
