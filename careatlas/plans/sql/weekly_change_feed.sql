WITH wide AS (
    SELECT * EXCLUDE (update_id, received_at) FROM (FROM providers UNION ALL BY NAME FROM provider_updates)
    QUALIFY row_number() OVER (PARTITION BY npi, file_date ORDER BY update_id DESC) = 1
),
steps AS (
    SELECT npi, file_date, column_name, nullif(written, '') AS new_value,
        lag(new_value) OVER in_order AS old_value, row_number() OVER in_order AS step
    FROM wide UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (npi, file_date))))
    WINDOW in_order AS (PARTITION BY npi, column_name ORDER BY file_date NULLS FIRST)
)
SELECT npi, file_date, column_name, 'update' AS change_type, old_value, new_value
FROM steps WHERE step > 1 AND old_value IS DISTINCT FROM new_value
UNION
SELECT npi, file_date, 'npi', 'insert', NULL, npi FROM steps WHERE step = 1 AND file_date IS NOT NULL
