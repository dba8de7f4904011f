SELECT
    raw.travel_duration AS travel_duration,
    count(*) AS offers,
    typed.travel_duration AS minutes,
    CASE WHEN raw.travel_duration LIKE '%H%M%' THEN typed.travel_duration END AS strict_minutes
FROM {{typed_raw_offers}} AS typed
GROUP BY ALL
