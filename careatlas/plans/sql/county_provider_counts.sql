SELECT county_fips, county_name, entity_type, count(*) AS providers
FROM specialists JOIN display_fields USING (npi) GROUP BY ALL
