WITH earlier AS (SELECT npi, address_line, zip_code FROM registry WHERE address_line || zip_code IS NOT NULL),
later AS (
    SELECT npi, address_line AS new_line, zip_code AS new_zip FROM current_records ANTI JOIN deactivations USING (npi)
    WHERE address_line || zip_code IS NOT NULL
),
fates AS (
    SELECT *, new_line = address_line AND new_zip = zip_code AS is_there, npi IN (SELECT npi FROM deactivations) AS ended,
        2 * count(new_line) OVER (PARTITION BY address_line, zip_code, new_line, new_zip)
            > count(*) OVER (PARTITION BY address_line, zip_code) AS with_most
    FROM earlier LEFT JOIN later USING (npi)
),
former AS (
    SELECT address_line, zip_code, count(*) AS before, count(*) FILTER (is_there) AS stayed,
        count(*) FILTER (NOT is_there) AS moved, count(*) FILTER (ended) AS deactivated,
        any_value(new_line) FILTER (with_most) AS new_line, any_value(new_zip) FILTER (with_most) AS new_zip
    FROM fates GROUP BY ALL
),
present AS (SELECT new_line AS address_line, new_zip AS zip_code, count(*) AS after FROM later GROUP BY ALL)
SELECT address_line, zip_code,
    CASE WHEN before IS NULL THEN 'opened' WHEN after > 0 THEN 'continuing' WHEN new_line IS NOT NULL THEN 'relocated'
        ELSE 'closed' END AS status,
    coalesce(before, 0) AS providers_before, coalesce(after, 0) AS providers_after, coalesce(stayed, 0) AS stayed,
    coalesce(moved, 0) AS moved, coalesce(deactivated, 0) AS deactivated,
    CASE WHEN status = 'relocated' THEN new_line END AS new_address_line,
    CASE WHEN status = 'relocated' THEN new_zip END AS new_zip_code
FROM former FULL JOIN present USING (address_line, zip_code)
