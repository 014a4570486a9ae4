WITH mentioned AS (
    SELECT county AS code FROM zip_county UNION SELECT fipscounty FROM county_names UNION SELECT county_fips FROM census
),
counted AS (
    SELECT code AS county_fips,
        (SELECT count(*) FROM zip_county WHERE county = code) AS zips,
        (SELECT count(*) FROM county_names WHERE fipscounty = code) AS name_rows,
        (SELECT count(DISTINCT countyname_fips) FROM county_names WHERE fipscounty = code) AS distinct_names,
        code IN (SELECT county_fips FROM census) AS in_census,
        code IN (SELECT county_fips FROM census WHERE population IS NOT NULL) AS has_population
    FROM mentioned WHERE code IS NOT NULL
)
SELECT *, zips > 0 AND name_rows > 0 AND in_census AS assignable FROM counted
