-- Every raw offer with its values typed (null where missing or unreadable), and the original row as "raw".
WITH trimmed AS (
    SELECT
        raw,
        regexp_extract(trim(search_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS searched,
        regexp_extract(trim(flight_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS flown,
        regexp_extract(
            trim(travel_duration, ' '),
            '^(P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?)$',
            ['whole', 'd', 'h', 'm']
        ) AS duration,
        lower(trim(is_non_stop, ' ')) AS flag,
        regexp_extract(trim(base_fare, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') AS base,
        regexp_extract(trim(total_fare, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') AS total,
        regexp_extract(trim(elapsed_days, ' '), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS elapsed,
        regexp_extract(trim(seats_remaining, ' '), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS seats,
        regexp_extract(trim(total_travel_distance, ' '), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS miles
    FROM raw_offers AS raw
)
SELECT
    raw,
    CASE WHEN searched NOT LIKE '0000%' THEN try_cast(searched AS DATE) END AS search_date,
    nullif(raw.leg_id, '') AS leg_id,
    CASE WHEN flown NOT LIKE '0000%' THEN try_cast(flown AS DATE) END AS flight_date,
    nullif(raw.starting_airport, '') AS starting_airport,
    nullif(raw.destination_airport, '') AS destination_airport,
    CASE WHEN right(duration.whole, 1) IN ('D', 'H', 'M') THEN try_cast(
        ('0' || duration.d)::DOUBLE * 1440 + ('0' || duration.h)::DOUBLE * 60 + ('0' || duration.m)::DOUBLE AS INTEGER
    ) END AS travel_duration,
    try_cast(elapsed AS INTEGER) AS elapsed_days,
    CASE
        WHEN flag IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN flag IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS is_non_stop,
    try_cast(base AS DECIMAL(18, 2)) AS base_fare,
    try_cast(total AS DECIMAL(18, 2)) AS total_fare,
    try_cast(seats AS INTEGER) AS seats_remaining,
    try_cast(miles AS INTEGER) AS total_travel_distance
FROM trimmed
