SELECT npi,
    CASE WHEN primary_slot IS NULL THEN 'no_primary_switch'
        WHEN nullif(primary_code, '') IS NULL THEN 'no_primary_code'
        WHEN primary_code NOT IN (SELECT code FROM taxonomy_codes) THEN 'unknown_taxonomy'
        WHEN zip_code IS NULL THEN 'no_postal_code'
        WHEN zip_code NOT IN (SELECT zip FROM zip_county) THEN 'zip_not_in_crosswalk'
        WHEN zip_code NOT IN (SELECT zip FROM zip_county JOIN census ON county = county_fips)
            THEN 'county_not_in_census'
        ELSE 'county_not_named' END AS reason,
    nullif(primary_code, '') AS taxonomy_code, zip_code
FROM registry
WHERE npi NOT IN (SELECT npi FROM summary JOIN county_of_zip USING (zip_code))
