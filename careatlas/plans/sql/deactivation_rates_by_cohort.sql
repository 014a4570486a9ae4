SELECT "grouping",
    CASE WHEN regexp_full_match(provider_enumeration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN nullif(year(try_strptime(provider_enumeration_date, '%m/%d/%Y')), 0)::INT END AS enumeration_year,
    count(*) AS providers, count(last_notice_at) AS deactivated, count(last_notice_at) / count(*) AS deactivation_rate
FROM registry LEFT JOIN first_notices USING (npi) LEFT JOIN taxonomy_codes ON code = primary_code
GROUP BY 1, 2
