WITH last_lines AS (
    SELECT cells FROM good_lines WHERE cells['npi'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cells['npi'] ORDER BY file_name DESC, line_no DESC) = 1
),
parts AS (
    SELECT cells,
        list_transform(
            ['name_prefix_text', 'first_name', 'middle_name', 'last_name__legal_name_', 'name_suffix_text',
                'credential_text'],
            lambda part: coalesce(cells['provider_' || part], '')) AS name,
        list_transform(['first', 'second'],
            lambda nth: trim(cells['provider_' || nth || '_line_business_practice_location_address'], ' ')) AS street,
        list_transform(['city_name', 'state_name', 'postal_code'],
            lambda part: trim(coalesce(cells['provider_business_practice_location_address_' || part], ''), ' '))
                AS town,
        list_filter(range(1, 16), lambda slot: cells['healthcare_provider_primary_taxonomy_switch_' || slot] = 'Y')
            AS slots
    FROM last_lines
)
SELECT cells['npi'] AS npi,
    -- The labels of the two entity types.
    CASE WHEN regexp_full_match(cells['entity_type_code'], ' *\+?0*1 *') THEN 'Provider (doctors, nurses, etc.)'
        WHEN regexp_full_match(cells['entity_type_code'], ' *\+?0*2 *')
            THEN 'Facility (Hospitals, Urgent Care, Doctors Offices)'
    END AS entity_type,
    coalesce(cells['provider_organization_name__legal_business_name_'],
        CASE WHEN name[2] || name[4] != '' THEN nullif(trim(array_to_string(name, ' '), ' '), '') END) AS entity_name,
    CASE WHEN street[1] IS NOT NULL
        THEN trim(format('{}, {}, {} {}', concat_ws(' ', street[1], street[2]), town[1], town[2], town[3]), ' ')
    END AS practice_address,
    code AS taxonomy_code, nullif("grouping", '') AS "grouping", nullif(classification, '') AS classification,
    nullif(specialization, '') AS specialization,
    left(cells['provider_business_practice_location_address_postal_code'], 5) AS zip_code
FROM parts JOIN taxonomy_codes ON code = cells['healthcare_provider_taxonomy_code_' || slots[1]]
