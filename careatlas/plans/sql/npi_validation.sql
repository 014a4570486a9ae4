WITH ids AS (
    SELECT 'providers' AS source_table, npi FROM providers
    UNION ALL SELECT 'provider_updates', npi FROM provider_updates
    UNION ALL SELECT 'deactivations', npi FROM deactivations
),
checked AS (
    SELECT *, CASE WHEN NOT regexp_full_match(npi, '[0-9]{10}') THEN 'bad_format'
        WHEN list_sum(list_transform(
            list_transform(range(1, 16), lambda place: ('80840' || npi)[place]::INT * (2 - place % 2)),
            lambda term: term // 10 + term % 10)) % 10 != 0 THEN 'bad_check_digit' END AS reason
    FROM ids
)
SELECT *, count(*) AS occurrences FROM checked WHERE reason IS NOT NULL GROUP BY ALL
