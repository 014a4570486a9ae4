WITH entries AS (
    SELECT *, lag(zip_code) OVER in_order AS from_zip, row_number() OVER in_order AS step
    FROM (SELECT DISTINCT npi, file_date, update_id, zip_code FROM all_records WHERE zip_code IS NOT NULL)
    WINDOW in_order AS (PARTITION BY npi ORDER BY file_date NULLS FIRST, update_id)
)
SELECT npi, updates, count(*) FILTER (from_zip != zip_code) AS moves, arg_max(zip_code, step) AS current_zip,
    arg_max(from_zip, step) FILTER (from_zip != zip_code) AS previous_zip,
    max(file_date) FILTER (from_zip != zip_code) AS last_move_date
FROM (SELECT npi, count(DISTINCT update_id) AS updates FROM provider_updates GROUP BY npi) LEFT JOIN entries USING (npi)
GROUP BY npi, updates
