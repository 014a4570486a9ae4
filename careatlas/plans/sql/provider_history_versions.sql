WITH changes AS (
    SELECT npi, file_date, struct_pack(
        organization_name := nullif(organization_name, ''), last_name := nullif(last_name, ''),
        address_line_1 := nullif(address_line_1, ''), postal_code := nullif(postal_code, ''),
        taxonomy_code := nullif(primary_code, '')) AS tracked
    FROM dated_records
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY npi ORDER BY file_date NULLS FIRST)
)
SELECT npi, (row_number() OVER in_order)::INT AS version, file_date AS valid_from,
    lead(file_date) OVER in_order AS valid_to, valid_to IS NULL AS is_current, tracked.*
FROM changes WINDOW in_order AS (PARTITION BY npi ORDER BY file_date NULLS FIRST)
