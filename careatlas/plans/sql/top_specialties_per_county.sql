SELECT county_fips, (row_number() OVER (PARTITION BY county_fips ORDER BY count(*) DESC, code))::INT AS position,
    code AS taxonomy_code, classification, count(*) AS providers,
    count(*) / sum(count(*)) OVER (PARTITION BY county_fips) AS share
FROM specialists GROUP BY county_fips, code, classification
QUALIFY position <= 5
