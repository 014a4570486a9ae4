WITH members AS (
    SELECT address_line, zip_code, kind, nullif(primary_code, '') AS code,
        count(code) OVER (PARTITION BY address_line, zip_code, code) AS holders
    FROM registry WHERE address_line IS NOT NULL AND zip_code IS NOT NULL
)
SELECT address_line, zip_code, count(*) AS providers, count(*) FILTER (kind = 1) AS persons,
    count(*) FILTER (kind = 2) AS facilities, count(DISTINCT code) AS specialties,
    first(code ORDER BY holders DESC, code) AS top_taxonomy_code
FROM members GROUP BY address_line, zip_code
