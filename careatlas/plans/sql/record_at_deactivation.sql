SELECT notice.npi, deactivation_date,
    CASE WHEN record.npi IS NULL THEN 'none' WHEN file_date IS NULL THEN 'registry' ELSE 'update' END AS record_source,
    file_date, entity_type_code, organization_name, last_name, postal_code,
    (SELECT count(DISTINCT update_id) FROM provider_updates AS later
        WHERE later.npi = notice.npi AND later.file_date > deactivation_date) AS later_updates
FROM first_notices AS notice
LEFT JOIN dated_records AS record ON record.npi = notice.npi AND coalesce(file_date <= deactivation_date, true)
WHERE deactivation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY notice.npi ORDER BY file_date DESC NULLS LAST) = 1
