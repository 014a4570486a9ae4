SELECT npi, slot::INT AS slot, codes[slot] AS taxonomy_code, switches[slot] AS primary_switch,
    coalesce(slot = primary_slot, false) AS is_primary, nullif("grouping", '') AS "grouping",
    nullif(classification, '') AS classification, nullif(specialization, '') AS specialization
FROM (SELECT npi, codes, switches, primary_slot, unnest(range(1, 16)) AS slot FROM registry)
LEFT JOIN taxonomy_codes ON code = codes[slot]
WHERE codes[slot] != ''
