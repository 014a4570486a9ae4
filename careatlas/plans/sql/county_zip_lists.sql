SELECT county_fips, string_agg(DISTINCT zip_code, chr(10) ORDER BY zip_code) AS zips,
    count(DISTINCT zip_code) AS zip_count, count(*) AS providers
FROM located GROUP BY county_fips
