SELECT file_name, line_no, cells['npi'] AS npi, cells['entity_type_code'] AS entity_type_code,
    cells['replacement_npi'] AS replacement_npi,
    cells['provider_organization_name__legal_business_name_'] AS organization_name,
    cells['provider_last_name__legal_name_'] AS last_name,
    cells['provider_credential_text'] AS credential,
    cells['provider_first_line_business_practice_location_address'] AS address_line_1,
    cells['provider_second_line_business_practice_location_address'] AS address_line_2,
    cells['provider_business_practice_location_address_postal_code'] AS postal_code,
    cells['healthcare_provider_taxonomy_code_1'] AS code_1,
    cells['healthcare_provider_primary_taxonomy_switch_1'] AS switch_1
FROM good_lines
