SELECT file_name, place::INT AS position, raw_name, clean_name, raw_name != clean_name AS renamed,
    count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS clashes
FROM (
    SELECT file_name, generate_subscripts(raw_names, 1) AS place, unnest(raw_names) AS raw_name,
        unnest(clean_names) AS clean_name
    FROM headers
)
