SELECT zip_code AS zip, county_fips, county_name, population, number_rank::INT AS population_rank,
    (count(*) OVER (PARTITION BY zip_code))::INT AS candidates
FROM ranked_counties
