SELECT response_id, row_no::INT AS row_no, lower(name) AS variable, survey_year, concat(state, county) AS county_fips,
    value
FROM (SELECT *, unnest(header) AS name, unnest(cells) AS value FROM census_rows)
WHERE name NOT IN ('state', 'county') AND list_unique(list_transform(header, lambda word: lower(word))) = len(header)
