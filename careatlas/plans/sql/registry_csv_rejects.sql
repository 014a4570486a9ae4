SELECT file_name, line_no,
    CASE WHEN clean_names IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'malformed'
        WHEN len(fields) < len(clean_names) THEN 'too_few_fields'
        ELSE 'too_many_fields' END AS reason,
    CASE WHEN clean_names IS NOT NULL THEN len(fields)::INT END AS field_count, line
FROM split_lines LEFT JOIN usable_headers USING (file_name)
WHERE line_no != 1 AND (len(fields) = len(clean_names)) IS NOT TRUE
