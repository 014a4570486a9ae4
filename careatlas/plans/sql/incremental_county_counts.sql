WITH changes AS (
    SELECT file_date, unnest([county_fips, from_county]) AS county, unnest([true, false]) AS enters
    FROM county_steps WHERE file_date IS NOT NULL AND county_fips IS DISTINCT FROM from_county
),
weeks AS (
    SELECT county, file_date AS week, count(*) FILTER (enters) AS entered, count(*) FILTER (NOT enters) AS departed
    FROM changes WHERE county IS NOT NULL GROUP BY ALL
)
SELECT county AS county_fips, week AS file_date, entered, departed,
    count(*) FILTER (coalesce(county_steps.file_date <= week, true) AND coalesce(replaced_on > week, true))
        AS providers_after
FROM weeks JOIN county_steps ON county_steps.county_fips = county GROUP BY 1, 2, 3, 4
