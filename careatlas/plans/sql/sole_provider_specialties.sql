SELECT county_fips, "grouping", classification, population, min(npi) AS npi
FROM current_records JOIN county_of_zip USING (zip_code) JOIN taxonomy_codes ON code = primary_code
WHERE npi NOT IN (SELECT npi FROM deactivations)
GROUP BY ALL HAVING count(*) = 1
