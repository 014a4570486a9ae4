WITH spans AS (
    SELECT county_fips, year(try_strptime(provider_enumeration_date, '%m/%d/%Y')) AS starts,
        CASE WHEN deactivation_date IS NOT NULL THEN greatest(starts, year(deactivation_date)) END AS ends
    FROM located LEFT JOIN first_notices USING (npi)
    WHERE regexp_full_match(provider_enumeration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND starts > 0
)
SELECT county_fips, shown::INT AS year, count(*) FILTER (starts = shown) AS added,
    count(*) FILTER (ends = shown) AS deactivated,
    count(*) FILTER (starts <= shown AND coalesce(ends > shown, true)) AS active
FROM (SELECT *, unnest(range(2005, 2026)) AS shown FROM spans) GROUP BY 1, 2
