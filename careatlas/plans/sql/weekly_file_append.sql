SELECT file_date, count(*) AS records, count(DISTINCT update_id) AS distinct_updates,
    count(DISTINCT npi) AS distinct_npis
FROM provider_updates GROUP BY file_date
