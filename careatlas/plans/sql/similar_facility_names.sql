WITH names AS (
    SELECT zip_code, upper(trim(organization_name, ' ')) AS name, count(*) AS facilities
    FROM registry WHERE kind = 2 AND name != '' GROUP BY ALL
),
pairs AS (
    SELECT zip_code, a.name AS name_a, b.name AS name_b, a.facilities AS facilities_a, b.facilities AS facilities_b,
        regexp_replace(a.name || b.name, '[[:ascii:]]+', '', 'g') AS wide
    FROM names AS a JOIN names AS b USING (zip_code)
    WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
),
-- DuckDB counts edits in bytes, so characters beyond ASCII are first replaced by one-byte control codes.
narrowed AS (
    SELECT *, array_to_string(list_distinct(string_split(wide, '')), '') AS letters,
        array_to_string(list_transform(range(14, 32), lambda code: chr(code::INT)), '') AS stand_ins
    FROM pairs
)
SELECT zip_code, name_a, name_b,
    levenshtein(translate(name_a, letters, stand_ins), translate(name_b, letters, stand_ins))::INT AS distance,
    facilities_a, facilities_b
FROM narrowed WHERE distance <= 2
