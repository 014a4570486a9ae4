WITH placed AS (
    SELECT npi, nullif(upper(trim(city, ' ')), '') AS town, nullif(upper(trim(state, ' ')), '') AS town_state,
        county_of_zip.county_fips AS by_zip, county_of_standard_zip.county_fips AS by_repair
    FROM registry LEFT JOIN county_of_zip USING (zip_code)
    LEFT JOIN standard_zips ON written = postal_code LEFT JOIN county_of_standard_zip USING (standard)
),
towns AS (
    SELECT town, town_state, by_zip AS by_town, count(*) / sum(count(*)) OVER (PARTITION BY town, town_state) AS share
    FROM placed WHERE by_zip IS NOT NULL GROUP BY town, town_state, by_zip
    QUALIFY row_number() OVER (PARTITION BY town, town_state ORDER BY count(*) DESC, by_zip) = 1
)
SELECT npi, coalesce(by_repair, by_town) AS county_fips,
    CASE WHEN by_repair IS NOT NULL THEN 'repaired_zip' WHEN by_town IS NOT NULL THEN 'city' END AS method,
    CASE WHEN by_repair IS NULL THEN share END AS city_share
FROM placed LEFT JOIN towns USING (town, town_state)
WHERE by_zip IS NULL
