SELECT quintile::INT AS quintile, count(*) AS counties, min(median_income) AS min_income,
    max(median_income) AS max_income,
    sum(population)::BIGINT AS population, sum(providers)::BIGINT AS providers,
    100000 * sum(providers) / sum(population) AS per_100k
FROM (
    SELECT *, ntile(5) OVER (ORDER BY median_income, county_fips) AS quintile
    FROM county_supply JOIN measures USING (county_fips) WHERE population > 0 AND median_income >= 0
)
GROUP BY quintile
