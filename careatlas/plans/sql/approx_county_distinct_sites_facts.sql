SELECT coalesce(county_fips, 'ALL') AS county_fips, count(*) AS providers,
    count(DISTINCT [address_line, zip_code]) FILTER (address_line IS NOT NULL) AS sites
FROM located GROUP BY ROLLUP (located.county_fips)
