WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS holders
    FROM (SELECT DISTINCT npi, unnest(codes) AS code FROM registry) WHERE code != ''
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS providers_both, a.holders AS providers_a,
    b.holders AS providers_b,
    count(*) * (SELECT count(DISTINCT npi) FROM held) / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b USING (npi) WHERE a.code < b.code GROUP BY 1, 2, 4, 5
