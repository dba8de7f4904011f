WITH instants AS (
    SELECT
        first_segment_airline_name AS airline_name, first_segment_departure_airport_code AS airport,
        first_segment_departure_time_raw AS departure, count(*) AS messages
    FROM {{departure_days}}
    WHERE first_segment_airline_name <> 'NULL' AND first_segment_departure_airport_code <> 'NULL'
    GROUP BY ALL
), marked AS (
    SELECT *, departure > lag(departure) OVER station + INTERVAL 30 MINUTES AS starts_wave
    FROM instants
    WINDOW station AS (PARTITION BY airline_name, airport ORDER BY departure)
), numbered AS (
    SELECT *, count(*) FILTER (starts_wave) OVER (PARTITION BY airline_name, airport ORDER BY departure) AS wave
    FROM marked
)
SELECT
    airline_name, airport,
    min(departure) AS first_departure, max(departure) AS last_departure, sum(messages)::BIGINT AS departures
FROM numbered
GROUP BY airline_name, airport, wave
