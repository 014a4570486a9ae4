SELECT npi, standard AS zip_code, county_fips, county_name, population
FROM registry LEFT JOIN standard_zips ON written = postal_code LEFT JOIN county_of_standard_zip USING (standard)
