WITH RECURSIVE flights AS {{timetable}}, busiest AS (
    SELECT from_airport AS origin FROM flights GROUP BY ALL ORDER BY count(*) DESC, from_airport LIMIT 1
), journeys AS (
    SELECT departure_time::DATE AS start_day, origin, to_airport AS airport, arrival_time AS landed, 1 AS taken
    FROM flights JOIN busiest ON from_airport = origin
    WHERE arrival_time < departure_time::DATE + INTERVAL 72 HOURS
    UNION
    SELECT start_day, origin, to_airport, min(arrival_time), taken + 1
    FROM journeys
    JOIN flights ON from_airport = airport AND departure_time >= landed + INTERVAL 45 MINUTES
    WHERE arrival_time < start_day + INTERVAL 72 HOURS
    GROUP BY start_day, origin, to_airport, taken
)
SELECT start_day, airport, origin, min(landed) AS earliest_arrival, min(taken) AS fewest_flights
FROM journeys
WHERE airport <> origin
GROUP BY ALL
