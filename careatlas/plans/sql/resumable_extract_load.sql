SELECT file_name,
    CASE WHEN file_name IN (SELECT file_name FROM usable_headers) THEN 'loaded' ELSE 'rejected' END AS status,
    count(cells) AS records, count(*) FILTER (line_no != 1 AND cells IS NULL) AS rejected_lines
FROM extract_lines LEFT JOIN good_lines USING (file_name, line_no) GROUP BY file_name
