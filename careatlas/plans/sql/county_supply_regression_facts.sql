SELECT county_fips, providers, population, median_income, median_home_value
FROM county_supply JOIN measures USING (county_fips)
WHERE population > 0 AND median_income > 0 AND median_home_value > 0
