WITH marked AS (
    SELECT *, list_filter(range(1, 16), lambda slot: switches[slot] = 'Y') AS slots FROM registry
)
SELECT npi, len(list_filter(codes, lambda code: code != ''))::INT AS filled_slots, len(slots)::INT AS primary_switches,
    primary_slot, nullif(primary_code, '') AS taxonomy_code,
    CASE WHEN primary_slot IS NULL THEN 'none'
        WHEN taxonomy_code IS NULL THEN 'code_missing'
        WHEN list_unique(list_transform(slots, lambda slot: nullif(codes[slot], ''))) > 1 THEN 'conflict'
        ELSE 'ok' END AS status
FROM marked
