SELECT npi,
    coalesce(nullif(organization_name, ''), nullif(provider_other_organization_name, ''), nullif(person_name, ''))
        AS entity_name,
    CASE WHEN organization_name != '' THEN 'legal'
        WHEN provider_other_organization_name != '' THEN 'other'
        WHEN person_name IS NOT NULL THEN 'person' END AS name_source
FROM registry
