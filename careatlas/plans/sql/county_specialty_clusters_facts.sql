SELECT county_fips, count(*) AS providers, list("grouping") AS groupings FROM specialists GROUP BY county_fips
