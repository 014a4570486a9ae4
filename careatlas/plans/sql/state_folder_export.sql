SELECT left(county_fips, 2) AS state_fips, count(*) AS providers, count(DISTINCT county_fips) AS counties,
    min(npi) AS first_npi, max(npi) AS last_npi
FROM located GROUP BY 1
