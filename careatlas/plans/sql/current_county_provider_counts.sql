SELECT county_fips, county_name, count(*) FILTER (is_active) AS providers,
    count(*) FILTER (is_active AND kind = 1) AS persons, count(*) FILTER (is_active AND kind = 2) AS facilities,
    count(*) FILTER (NOT is_active) AS deactivated
FROM (SELECT *, npi NOT IN (SELECT npi FROM deactivations) AS is_active FROM current_records)
JOIN county_of_zip USING (zip_code)
GROUP BY county_fips, county_name
