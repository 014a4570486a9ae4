WITH catchments AS (
    SELECT home.county_fips, near.county_fips AS neighbour, greatest(near.population, 0) AS residents
    FROM (
        SELECT one.county AS a, other.county AS b FROM zip_county AS one JOIN zip_county AS other USING (zip)
        UNION SELECT county_fips, county_fips FROM counties
    )
    JOIN counties AS home ON home.county_fips = a JOIN counties AS near ON near.county_fips = b
),
demand AS (SELECT county_fips, sum(residents)::BIGINT AS catchment_population FROM catchments GROUP BY ALL),
supply AS (
    SELECT county_fips, "grouping", catchment_population, count(npi) AS providers,
        coalesce(providers / nullif(catchment_population, 0), 0) AS ratio
    FROM (SELECT *, unnest((SELECT list(DISTINCT "grouping") FROM taxonomy_codes)) AS "grouping" FROM demand)
    LEFT JOIN specialists USING (county_fips, "grouping") GROUP BY 1, 2, 3
)
SELECT home.county_fips, home."grouping", home.providers, sum(near.providers)::BIGINT AS reachable_providers,
    home.catchment_population, 100000 * sum(near.ratio) AS access_per_100k
FROM supply AS home JOIN catchments USING (county_fips)
JOIN supply AS near ON near.county_fips = neighbour AND near."grouping" = home."grouping"
GROUP BY ALL
