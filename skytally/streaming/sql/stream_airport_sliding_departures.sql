WITH counted AS (
    SELECT *, date_trunc('hour', first_segment_departure_time_raw) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM {{departure_days}}
    WHERE first_segment_departure_airport_code <> 'NULL'
)
SELECT
    first_segment_departure_airport_code AS airport,
    window_start,
    window_start + INTERVAL 3 HOURS AS window_end,
    count(*) AS departures,
    count(second_segment_departure_time_raw) AS connecting_departures
FROM counted
GROUP BY ALL
