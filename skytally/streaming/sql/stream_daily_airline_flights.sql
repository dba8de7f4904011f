SELECT
    departure_day || 'T00:00:00.000Z,' || (departure_day + 1) || 'T00:00:00.000Z' AS day_window,
    first_segment_airline_name,
    count(*) AS flights_count
FROM {{departure_days}}
GROUP BY ALL
