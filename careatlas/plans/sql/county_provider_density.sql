WITH density AS (
    SELECT county_fips, state_fips, county_name, population, providers,
        CASE WHEN population > 0 THEN 100000 * providers / population END AS per_100k
    FROM county_supply
)
SELECT *, CASE WHEN per_100k IS NOT NULL THEN (
    SELECT 1 + count(*) FROM density AS peer WHERE peer.state_fips = density.state_fips
        AND peer.per_100k > density.per_100k
)::INT END AS state_rank
FROM density
