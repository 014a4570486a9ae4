SELECT npi, "grouping" AS known_grouping, kind
FROM registry LEFT JOIN taxonomy_codes ON code = primary_code
WHERE kind IN (1, 2)
