WITH RECURSIVE links AS (SELECT npi, replacement_npi FROM providers WHERE replacement_npi != ''),
-- Walking back from the ends of the chains never enters a loop.
ended AS (
    SELECT npi, replacement_npi AS final_npi, 1 AS hops FROM links WHERE replacement_npi NOT IN (SELECT npi FROM links)
    UNION ALL SELECT links.npi, final_npi, hops + 1 FROM ended JOIN links ON links.replacement_npi = ended.npi
)
SELECT npi,
    CASE WHEN final_npi IS NULL THEN 'cycle'
        WHEN final_npi IN (SELECT npi FROM providers) THEN 'resolved' ELSE 'unknown_target' END AS status,
    final_npi, hops
FROM links LEFT JOIN ended USING (npi)
