SELECT DISTINCT npi FROM all_records
