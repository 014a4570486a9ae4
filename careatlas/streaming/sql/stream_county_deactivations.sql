SELECT county_fips, count(*) - count(last_notice_at) AS active, count(last_notice_at) AS deactivated,
    max(last_notice_at) AS last_notice_at
FROM located LEFT JOIN first_notices USING (npi) GROUP BY county_fips
