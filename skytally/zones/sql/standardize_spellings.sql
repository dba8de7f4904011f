WITH cells (kind, spelling) AS (
    SELECT 'airport', unnest([starting_airport, destination_airport]) FROM clean_offers
    UNION ALL
    SELECT 'airport', unnest([from_airport, to_airport]) FROM {{flown_segments}}
    UNION ALL
    SELECT 'airline', airline_name FROM {{flown_segments}}
    UNION ALL
    SELECT 'equipment', equipment_description FROM {{flown_segments}}
)
SELECT
    kind, spelling, count(*) AS occurrences,
    first(spelling) OVER (alike ORDER BY count(*) DESC, spelling) AS standard_spelling,
    (sum(count(*)) OVER alike)::BIGINT AS group_occurrences
FROM cells
WHERE spelling <> 'NULL' AND trim(spelling, ' ') <> ''
GROUP BY kind, spelling
WINDOW alike AS (PARTITION BY kind, lower(trim(spelling, ' ')))
