WITH flights AS {{timetable}}
SELECT
    inbound.*,
    count(onward.to_airport) AS onward_flights,
    count(DISTINCT onward.to_airport) AS onward_destinations,
    min(onward.departure_time) AS next_departure
FROM flights AS inbound
LEFT JOIN flights AS onward
    ON onward.from_airport = inbound.to_airport
    AND onward.to_airport <> inbound.from_airport
    AND onward.departure_time >= inbound.arrival_time + INTERVAL 45 MINUTES
    AND onward.departure_time <= inbound.arrival_time + INTERVAL 240 MINUTES
GROUP BY ALL
