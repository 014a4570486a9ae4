-- Terms shared by the SQL definitions of the jobs.
WITH
-- Rows of the extract, which have no file_date, and of the updates, under short names.
named_records AS (
    SELECT *,
        provider_organization_name__legal_business_name_ AS organization_name,
        provider_last_name__legal_name_ AS last_name,
        provider_first_name AS first_name,
        provider_first_line_business_practice_location_address AS address_line_1,
        provider_second_line_business_practice_location_address AS address_line_2,
        provider_business_practice_location_address_city_name AS city,
        provider_business_practice_location_address_state_name AS state,
        provider_business_practice_location_address_postal_code AS postal_code,
        regexp_replace(provider_business_practice_location_address_telephone_number, '[^0-9]', '', 'g') AS digits,
        list_value(*COLUMNS('^healthcare_provider_taxonomy_code_')) AS codes,
        list_value(*COLUMNS('^healthcare_provider_primary_taxonomy_switch_')) AS switches
    FROM (FROM providers UNION ALL BY NAME FROM provider_updates)
),
all_records AS (
    SELECT *,
        CASE WHEN regexp_full_match(entity_type_code, ' *[+-]?[0-9]+ *')
            THEN try_cast(entity_type_code AS BIGINT) END AS kind,
        list_position(switches, 'Y') AS primary_slot,
        codes[list_position(switches, 'Y')] AS primary_code,
        nullif(left(postal_code, 5), '') AS zip_code,
        nullif(upper(trim(address_line_1, ' ')), '') AS address_line,
        CASE WHEN length(digits) = 10 AND digits != '0000000000' THEN digits END AS phone,
        CASE WHEN concat(first_name, last_name) != '' THEN trim(array_to_string(list_transform(
            [provider_name_prefix_text, first_name, provider_middle_name, last_name,
             provider_name_suffix_text, provider_credential_text],
            lambda part: coalesce(part, '')), ' '), ' ') END AS person_name
    FROM named_records
),
registry AS (FROM all_records WHERE file_date IS NULL),
update_rows AS (FROM all_records WHERE file_date IS NOT NULL),
-- An npi's extract row and the last row that each weekly file has for it.
dated_records AS (FROM all_records QUALIFY row_number() OVER (PARTITION BY npi, file_date ORDER BY update_id DESC) = 1),
current_records AS (
    FROM dated_records QUALIFY row_number() OVER (PARTITION BY npi ORDER BY file_date DESC NULLS LAST) = 1
),
first_notices AS (
    SELECT npi, max(received_at) AS last_notice_at,
        min(CASE WHEN regexp_full_match(deactivation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            AND deactivation_date NOT LIKE '%0000'
            THEN try_strptime(deactivation_date, '%m/%d/%Y')::DATE END) AS deactivation_date
    FROM deactivations GROUP BY npi
),
census AS (
    SELECT state || county AS county_fips, state AS state_fips, b01001_001e AS population_text,
        CASE WHEN regexp_full_match(b01001_001e, ' *[+-]?[0-9]+ *')
            THEN try_cast(b01001_001e AS BIGINT) END AS population
    FROM county_census
),
measures AS (
    SELECT state || county AS county_fips,
        CASE WHEN regexp_full_match(b19013_001e, ' *(\+?[0-9]+|-0+) *')
            THEN try_cast(b19013_001e AS BIGINT) END AS median_income,
        CASE WHEN regexp_full_match(b25077_001e, ' *(\+?[0-9]+|-0+) *')
            THEN try_cast(b25077_001e AS BIGINT) END AS median_home_value
    FROM county_measures
),
named_counties AS (
    SELECT fipscounty AS county_fips, min(countyname_fips) AS county_name,
        min(nullif(countyname_fips, '')) AS shown_name
    FROM county_names GROUP BY 1
),
counties AS (FROM census JOIN named_counties USING (county_fips)),
crosswalk AS (
    SELECT zip AS zip_code, county AS county_fips,
        CASE WHEN regexp_full_match(tot_ratio, '[-+0-9.eE ]+') AND isfinite(try_cast(tot_ratio AS DOUBLE))
            THEN try_cast(tot_ratio AS DOUBLE) END AS ratio
    FROM zip_county
),
ranked_counties AS (
    SELECT *,
        row_number() OVER (PARTITION BY zip_code ORDER BY population DESC NULLS LAST, county_fips) AS number_rank,
        row_number() OVER (
            PARTITION BY zip_code ORDER BY nullif(population_text, '') DESC NULLS FIRST, county_fips) AS text_rank
    FROM crosswalk JOIN counties USING (county_fips)
),
county_of_zip AS (SELECT zip_code, county_fips, county_name, population FROM ranked_counties WHERE number_rank = 1),
standard_zips AS (
    SELECT written, regexp_replace(written, '[ -]', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '[0-9]{1,5}') THEN lpad(bare, 5, '0')
            WHEN regexp_full_match(bare, '[0-9]{6,9}') THEN left(lpad(bare, 9, '0'), 5) END AS standard
    FROM (SELECT postal_code AS written FROM registry UNION SELECT zip FROM zip_county)
),
county_of_standard_zip AS (
    SELECT standard, county_fips, county_name, population
    FROM zip_county JOIN standard_zips ON written = zip
    JOIN counties ON county_fips = CASE WHEN length(county) < 5 THEN lpad(county, 5, '0') ELSE county END
    QUALIFY row_number() OVER (PARTITION BY standard ORDER BY population DESC NULLS LAST, county_fips) = 1
),
ratio_county_of_zip AS (
    SELECT zip_code, first(county_fips ORDER BY ratio DESC NULLS LAST, county_fips) AS county_by_ratio
    FROM crosswalk JOIN named_counties USING (county_fips) GROUP BY zip_code
),
located AS (FROM registry JOIN county_of_zip USING (zip_code)),
specialists AS (FROM located JOIN taxonomy_codes ON code = primary_code),
county_supply AS (
    SELECT *, (SELECT count(*) FROM located WHERE located.county_fips = counties.county_fips) AS providers FROM counties
),
county_steps AS (
    SELECT npi, file_date, county_fips, lag(county_fips) OVER in_order AS from_county,
        lead(file_date) OVER in_order AS replaced_on
    FROM dated_records LEFT JOIN county_of_zip USING (zip_code)
    WINDOW in_order AS (PARTITION BY npi ORDER BY file_date NULLS FIRST)
),
display_fields AS (
    SELECT npi,
        -- The labels of the two entity types.
        CASE kind WHEN 1 THEN 'Provider (doctors, nurses, etc.)'
            WHEN 2 THEN 'Facility (Hospitals, Urgent Care, Doctors Offices)' END AS entity_type,
        coalesce(nullif(organization_name, ''), nullif(person_name, '')) AS entity_name,
        CASE WHEN address_line_1 != '' THEN trim(format('{}, {}, {} {}',
            concat_ws(' ', trim(address_line_1, ' '), trim(nullif(address_line_2, ''), ' ')),
            trim(coalesce(city, ''), ' '), trim(coalesce(state, ''), ' '), trim(coalesce(postal_code, ''), ' ')
        ), ' ') END AS practice_address,
        nullif(primary_code, '') AS taxonomy_code,
        zip_code
    FROM registry
),
summary AS (
    SELECT npi, entity_type, entity_name, practice_address, taxonomy_code, nullif("grouping", '') AS "grouping",
        nullif(classification, '') AS classification, nullif(specialization, '') AS specialization, zip_code
    FROM display_fields JOIN taxonomy_codes ON code = taxonomy_code
),
-- Delivered CSV lines with their fields, which are null for a malformed line.
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) END AS fields
    FROM extract_lines
),
headers AS (
    SELECT file_name, fields AS raw_names,
        list_transform(fields, lambda name: lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g'))) AS clean_names
    FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL
),
usable_headers AS (FROM headers WHERE list_unique(clean_names) = len(clean_names)),
good_lines AS (
    SELECT file_name, line_no, clean_names,
        CASE WHEN len(fields) = list_unique(clean_names) AND len(fields) = len(clean_names)
            THEN map(clean_names, list_transform(fields, lambda field: nullif(field, ''))) END AS cells
    FROM split_lines JOIN usable_headers USING (file_name)
    WHERE line_no != 1 AND len(fields) = len(clean_names)
),
-- Saved census answers that are arrays of arrays of strings or nulls, and their rows that fit the header.
census_tables AS (
    SELECT *, CASE WHEN json_valid(payload)
        AND regexp_full_match(
            regexp_replace(regexp_replace(payload, '"([^"\\]|\\.)*"|null', '"', 'g'), '\s', '', 'g'),
            '\[\[("(,")*)?\](,\[("(,")*)?\])*\]')
        THEN from_json(payload, '[["VARCHAR"]]') END AS arrays
    FROM census_responses
),
census_rows AS (
    SELECT response_id, survey_year, fetched_at, row_no, arrays[1] AS header, arrays[row_no + 1] AS cells,
        cells[list_position(header, 'state')] AS state, cells[list_position(header, 'county')] AS county
    FROM (SELECT *, unnest(range(1, len(arrays))) AS row_no FROM census_tables)
    WHERE list_unique(header) = list_count(header) AND list_count(header) >= len(header) - 1
        AND list_has_all(header, ['state', 'county']) AND len(cells) = len(header)
)
