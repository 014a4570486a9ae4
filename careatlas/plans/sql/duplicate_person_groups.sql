-- In Unicode the upper case of ß is SS, which DuckDB has to be told.
WITH persons AS (
    SELECT npi, upper(replace(trim(first_name, ' '), 'ß', 'SS')) AS first_name,
        upper(replace(trim(last_name, ' '), 'ß', 'SS')) AS last_name, zip_code
    FROM registry WHERE kind = 1
)
SELECT npi, min(npi) OVER namesakes AS group_npi, count(*) OVER namesakes AS group_size, first_name, last_name, zip_code
FROM persons WHERE first_name != '' AND last_name != '' AND zip_code IS NOT NULL
WINDOW namesakes AS (PARTITION BY first_name, last_name, zip_code)
QUALIFY group_size > 1
