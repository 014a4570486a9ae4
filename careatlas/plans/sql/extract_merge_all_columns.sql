WITH applied AS (
    SELECT cells['npi'] AS id, file_name, line_no, unnest(map_keys(cells)) AS name, unnest(map_values(cells)) AS value
    FROM good_lines WHERE cells['npi'] IS NOT NULL AND NOT list_contains(clean_names, '')
),
stored AS (FROM (SELECT npi AS id, * FROM providers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE id)))),
final AS (
    SELECT id, name, nullif(value, '') AS value, file_name, line_no,
        name NOT IN (SELECT column_name FROM (DESCRIBE providers)) AS is_added
    FROM (FROM applied UNION ALL BY NAME FROM stored)
    QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
)
SELECT any_value(value) FILTER (name = 'npi') AS npi,
    any_value(file_name) FILTER (name = 'npi') AS file_name,
    any_value(line_no) FILTER (name = 'npi') AS line_no,
    any_value(value) FILTER (name = 'replacement_npi') AS replacement_npi,
    any_value(value) FILTER (name = 'provider_organization_name__legal_business_name_') AS legal_business_name,
    any_value(value) FILTER (name = 'provider_last_name__legal_name_') AS last_name,
    any_value(value) FILTER (name = 'provider_business_practice_location_address_postal_code') AS practice_postal_code,
    count(value)::INT AS filled_columns,
    string_agg(name || '=' || value, ';' ORDER BY name) FILTER (is_added) AS added_values
FROM final GROUP BY id
