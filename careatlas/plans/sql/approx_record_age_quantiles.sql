WITH ages AS (
    SELECT "grouping", (DATE '2025-04-13' - try_strptime(last_update_date, '%m/%d/%Y')::DATE)::INT AS age
    FROM registry LEFT JOIN taxonomy_codes ON code = primary_code
    WHERE regexp_full_match(last_update_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND last_update_date NOT LIKE '%0000'
        AND age IS NOT NULL
)
SELECT "grouping", records, ordered[(records * 50 + 99) // 100] AS p50_days,
    ordered[(records * 90 + 99) // 100] AS p90_days, ordered[(records * 99 + 99) // 100] AS p99_days
FROM (SELECT "grouping", count(*) AS records, list(age ORDER BY age) AS ordered FROM ages GROUP BY 1)
