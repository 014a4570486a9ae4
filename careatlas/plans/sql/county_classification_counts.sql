SELECT county_fips, "grouping", classification, county_name, count(*) AS providers,
    count(*) FILTER (kind = 1) AS persons, count(*) FILTER (kind = 2) AS facilities
FROM specialists GROUP BY ALL
