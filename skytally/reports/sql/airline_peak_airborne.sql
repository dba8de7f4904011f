WITH flights AS (
    SELECT DISTINCT airline_name, from_airport, to_airport, departure_time, arrival_time
    FROM {{flown_segments}}
    WHERE airline_name IS NOT NULL AND from_airport IS NOT NULL AND to_airport IS NOT NULL
        AND arrival_time > departure_time AND arrival_time <= departure_time + INTERVAL 24 HOURS
), aloft AS (
    SELECT airline_name, flight_day, greatest(departure_time, flight_day::TIMESTAMP) AS since, arrival_time
    FROM (SELECT *, departure_time::DATE + unnest([0, 1]) AS flight_day FROM flights)
    WHERE flight_day < arrival_time
), moments AS (
    SELECT
        airline_name, flight_day,
        count(*) AS flights,
        count(*) FILTER (since <= peak_time AND peak_time < arrival_time) AS peak_airborne,
        peak_time
    FROM (SELECT DISTINCT airline_name, flight_day, since AS peak_time FROM aloft)
    JOIN aloft USING (airline_name, flight_day)
    GROUP BY ALL
)
SELECT DISTINCT ON (airline_name, flight_day) * FROM moments ORDER BY peak_airborne DESC, peak_time
