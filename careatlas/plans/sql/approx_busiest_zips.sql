SELECT zip_code, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM all_records WHERE zip_code IS NOT NULL GROUP BY zip_code
QUALIFY 1000 * approx_rows >= total_rows
