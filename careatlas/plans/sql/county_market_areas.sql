WITH RECURSIVE strong AS (FROM crosswalk WHERE ratio >= 0.25),
links AS (
    SELECT DISTINCT one.county_fips AS a, other.county_fips AS b
    FROM strong AS one JOIN strong AS other USING (zip_code)
),
reach AS (
    SELECT county_fips, county_fips AS reached FROM crosswalk
    UNION SELECT county_fips, b FROM reach JOIN links ON a = reached
),
areas AS (SELECT county_fips, min(reached) AS area_fips, count(*) AS area_counties FROM reach GROUP BY county_fips),
supply AS (
    SELECT area_fips, count(DISTINCT npi) AS counted
    FROM areas JOIN strong USING (county_fips) JOIN registry USING (zip_code) GROUP BY area_fips
)
SELECT county_fips, area_fips, area_counties, coalesce(counted, 0) AS area_providers
FROM areas LEFT JOIN supply USING (area_fips)
