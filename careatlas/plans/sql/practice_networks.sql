WITH RECURSIVE contacts AS (
    SELECT npi, to_json([address_line, zip_code])::VARCHAR AS contact, true AS is_site
    FROM registry WHERE address_line IS NOT NULL AND zip_code IS NOT NULL
    UNION ALL SELECT npi, phone, false FROM registry WHERE phone IS NOT NULL
),
lowest (npi, network_npi) USING KEY (npi) AS (
    SELECT npi, npi FROM providers
    UNION ALL
    SELECT npi, min(offer)
    FROM (SELECT contact, min(network_npi) AS offer FROM lowest JOIN contacts USING (npi) GROUP BY contact)
    JOIN contacts USING (contact) JOIN recurring.lowest AS known USING (npi)
    WHERE offer < known.network_npi GROUP BY npi
),
networks AS (
    SELECT network_npi, count(DISTINCT npi) AS network_size, count(DISTINCT contact) FILTER (is_site) AS network_sites
    FROM lowest LEFT JOIN contacts USING (npi) GROUP BY network_npi
)
SELECT npi, network_npi, network_size, network_sites FROM lowest JOIN networks USING (network_npi)
