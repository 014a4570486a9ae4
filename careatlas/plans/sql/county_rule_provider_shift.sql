WITH picks AS (
    SELECT county_fips AS old, county_by_ratio AS new, unnest(list_distinct([county_fips, county_by_ratio])) AS county
    FROM registry LEFT JOIN county_of_zip USING (zip_code) LEFT JOIN ratio_county_of_zip USING (zip_code)
)
SELECT county AS county_fips, count(*) FILTER (county = old) AS by_population,
    count(*) FILTER (county = new) AS by_ratio,
    count(*) FILTER (county IS DISTINCT FROM old) AS gained, count(*) FILTER (county IS DISTINCT FROM new) AS lost
FROM picks GROUP BY county
