WITH used AS (FROM crosswalk WHERE ratio > 0),
zips AS (SELECT zip_code, sum(ratio) AS whole, count(*) AS parts FROM used GROUP BY zip_code)
SELECT county_fips, sum(ratio / whole) AS allocated_providers, count(*) AS possible_providers,
    count(*) FILTER (parts = 1) AS certain_providers
FROM registry JOIN used USING (zip_code) JOIN zips USING (zip_code) GROUP BY county_fips
