WITH states AS (SELECT DISTINCT zip AS zip_code, upper(trim(usps_zip_pref_state, ' ')) AS zip_state FROM zip_county)
SELECT npi, zip_code, upper(trim(state, ' ')) AS provider_state,
    string_agg(zip_state, ',' ORDER BY zip_state) AS zip_states
FROM registry JOIN states USING (zip_code)
WHERE zip_state != '' AND provider_state != ''
GROUP BY 1, 2, 3 HAVING bool_and(zip_state != upper(trim(state, ' ')))
