WITH frequencies AS (
    SELECT column_name, written, count(*) AS times, count(written) AS filled
    FROM providers UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    UNION ALL SELECT column_name, NULL, 0, 0 FROM (DESCRIBE providers)
)
SELECT column_name, sum(times)::BIGINT AS total_rows, sum(times - filled)::BIGINT AS null_values,
    sum(CASE WHEN regexp_full_match(written, ' *') THEN times ELSE 0 END)::BIGINT AS blank_values,
        count(written) AS distinct_values,
    max(length(written))::INT AS max_length, first(written ORDER BY filled DESC, written) AS top_value,
    max(filled) AS top_count
FROM frequencies GROUP BY column_name
