WITH usable AS (
    SELECT response_id, arrays[1] AS header FROM census_tables
    WHERE list_has_all(header, ['state', 'county'])
        AND list_unique(list_transform(header, lambda word: lower(word))) = len(header)
),
variables AS (
    SELECT DISTINCT lower(name) AS variable FROM (SELECT unnest(header) AS name FROM usable)
    WHERE variable NOT IN ('state', 'county', 'name')
),
latest AS (
    SELECT state || county AS county_fips, lower(name) AS variable, survey_year, try_cast(figure AS DOUBLE) AS value
    FROM (SELECT *, unnest(header) AS name, unnest(cells) AS figure FROM census_rows SEMI JOIN usable USING (response_id))
    WHERE regexp_full_match(figure, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(value) AND value >= 0
    QUALIFY row_number() OVER (
        PARTITION BY county_fips, variable ORDER BY survey_year DESC, fetched_at DESC, response_id DESC, row_no DESC) = 1
),
placed AS (
    SELECT npi, standard AS zip_code, county_fips, unnest((SELECT list(variable) FROM variables)) AS variable
    FROM registry LEFT JOIN standard_zips ON written = postal_code LEFT JOIN county_of_standard_zip USING (standard)
)
SELECT npi, variable, zip_code, county_fips, survey_year, value
FROM placed LEFT JOIN latest USING (county_fips, variable)
