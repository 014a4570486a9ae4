SELECT from_county, county_fips AS to_county, count(*) AS moves, count(DISTINCT npi) AS providers,
    min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM county_steps WHERE from_county != county_fips GROUP BY ALL
