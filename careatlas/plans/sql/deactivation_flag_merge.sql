SELECT npi, last_notice_at IS NULL AS is_active, deactivation_date, entity_type_code, organization_name, last_name
FROM registry LEFT JOIN first_notices USING (npi)
