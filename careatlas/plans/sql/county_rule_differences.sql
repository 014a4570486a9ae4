SELECT zip_code AS zip, county_fips AS county_by_population, county_by_ratio
FROM county_of_zip FULL JOIN ratio_county_of_zip USING (zip_code)
WHERE county_fips IS DISTINCT FROM county_by_ratio
