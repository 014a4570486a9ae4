WITH grid AS (SELECT *, unnest((SELECT list(DISTINCT "grouping") FROM taxonomy_codes)) AS "grouping" FROM counties),
states AS (
    SELECT state_fips, "grouping", count(*) AS counted FROM specialists JOIN census USING (county_fips) GROUP BY ALL
)
SELECT county_fips, "grouping", population, coalesce(counted, 0) AS state_providers
FROM grid ANTI JOIN specialists USING (county_fips, "grouping") LEFT JOIN states USING (state_fips, "grouping")
