WITH yearly AS (
    SELECT state || county AS county_fips, survey_year, try_cast(figure AS BIGINT) AS population
    FROM (SELECT *, cells[list_position(header, 'B01001_001E')] AS figure FROM census_rows)
    WHERE county_fips IS NOT NULL AND regexp_full_match(figure, ' *[+-]?[0-9]+ *') AND population >= 0
    QUALIFY row_number() OVER (
        PARTITION BY county_fips, survey_year ORDER BY fetched_at DESC, response_id DESC, row_no DESC) = 1
)
SELECT this.*, this.population - earlier.population AS population_change,
    population_change / nullif(earlier.population, 0) AS growth
FROM yearly AS this
LEFT JOIN yearly AS earlier ON earlier.county_fips = this.county_fips AND earlier.survey_year = this.survey_year - 1
