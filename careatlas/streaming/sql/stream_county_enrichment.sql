SELECT update_id, npi, nullif(primary_code, '') AS taxonomy_code, "grouping", classification, zip_code, county_fips,
    county_name
FROM update_rows LEFT JOIN county_of_zip USING (zip_code) LEFT JOIN taxonomy_codes ON code = nullif(primary_code, '')
