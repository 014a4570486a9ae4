SELECT npi, code AS taxonomy_code, classification, zip_code, county_fips, county_name,
    npi NOT IN (SELECT npi FROM deactivations) AS is_active, file_date
FROM current_records JOIN county_of_zip USING (zip_code) JOIN taxonomy_codes ON code = primary_code
