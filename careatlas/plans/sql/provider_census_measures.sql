SELECT npi, county_fips, population, median_income, median_home_value
FROM registry LEFT JOIN county_of_zip USING (zip_code) LEFT JOIN measures USING (county_fips)
