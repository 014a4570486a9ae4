SELECT CASE grouping(state_fips, county_fips) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'nation' END AS level,
    state_fips, county_fips, count(*) AS providers, count(*) FILTER (kind = 1) AS persons,
    count(*) FILTER (kind = 2) AS facilities, count(DISTINCT nullif(primary_code, '')) AS specialties
FROM (SELECT *, left(county_fips, 2) AS state_fips FROM located)
GROUP BY ROLLUP (state_fips, county_fips)
