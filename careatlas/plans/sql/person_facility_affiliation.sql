SELECT person.npi, facility.npi AS facility_npi, facility.organization_name AS facility_name,
    coalesce(person.phone = facility.phone, false) AS phone_match,
    count(*) OVER (PARTITION BY person.npi) AS facilities_at_site
FROM registry AS person JOIN registry AS facility USING (address_line, zip_code)
WHERE person.kind = 1 AND facility.kind = 2
QUALIFY row_number() OVER (PARTITION BY person.npi ORDER BY phone_match DESC, facility.npi) = 1
