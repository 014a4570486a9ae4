WITH RECURSIVE borders AS (
    SELECT DISTINCT one.county_fips AS a, other.county_fips AS b
    FROM ranked_counties AS one JOIN ranked_counties AS other USING (zip_code)
),
routes (county_fips, "grouping", hops, nearest_county) USING KEY (county_fips, "grouping") AS (
    SELECT DISTINCT county_fips, "grouping", 0, county_fips FROM specialists
    UNION ALL
    SELECT b, routes."grouping", min(hops) + 1, min(nearest_county)
    FROM routes JOIN borders ON a = routes.county_fips
    WHERE NOT EXISTS (FROM recurring.routes AS known WHERE known.county_fips = b
        AND known."grouping" = routes."grouping")
    GROUP BY 1, 2
),
grid AS (SELECT county_fips, unnest((SELECT list(DISTINCT "grouping") FROM taxonomy_codes)) AS "grouping" FROM counties)
SELECT * FROM grid LEFT JOIN routes USING (county_fips, "grouping")
