SELECT npi, a.entity_type_code, b.last_name, c.postal_code, d.primary_code AS taxonomy_code,
    count(*)::DECIMAL(38, 0) AS copies
FROM update_rows AS a JOIN update_rows AS b USING (npi) JOIN update_rows AS c USING (npi)
    JOIN update_rows AS d USING (npi)
GROUP BY ALL
