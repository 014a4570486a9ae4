SELECT npi, zip_code, located.county_fips AS county_by_number, ranked_counties.county_fips AS county_by_text
FROM located JOIN ranked_counties USING (zip_code)
WHERE text_rank = 1 AND number_rank != 1
