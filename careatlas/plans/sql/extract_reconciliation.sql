WITH stored AS (
    FROM (SELECT npi AS id, * FROM providers) UNPIVOT INCLUDE NULLS (stored_value FOR name IN (COLUMNS(* EXCLUDE id)))
),
compared AS (
    SELECT file_name, line_no, cells['npi'] AS npi, count(id) > 0 AS is_known,
        string_agg(name, ',' ORDER BY name) FILTER (
            list_contains(clean_names, name) AND cells[name] IS DISTINCT FROM nullif(stored_value, ''))
                AS changed_columns
    FROM good_lines LEFT JOIN stored ON id = cells['npi']
    WHERE cells['npi'] IS NOT NULL GROUP BY 1, 2, 3
)
SELECT file_name, line_no, npi,
    CASE WHEN NOT is_known THEN 'new' WHEN changed_columns IS NULL THEN 'same' ELSE 'changed' END AS status,
        changed_columns
FROM compared
