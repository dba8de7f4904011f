WITH prices AS (
    SELECT starting_airport, destination_airport, flight_date, min(total_fare) AS fare
    FROM clean_offers
    WHERE total_fare > 0 AND starting_airport <> destination_airport
    GROUP BY ALL
)
SELECT
    there.starting_airport, there.destination_airport, there.flight_date,
    first(back.flight_date ORDER BY back.fare, back.flight_date) AS return_date,
    there.fare AS outbound_fare,
    min(back.fare) AS return_fare,
    min(there.fare::DECIMAL(19, 2) + back.fare)::DECIMAL(19, 2) AS round_trip_fare,
    count(*)::INTEGER AS return_options
FROM prices AS there
JOIN prices AS back
    ON back.starting_airport = there.destination_airport
    AND back.destination_airport = there.starting_airport
    AND back.flight_date - there.flight_date BETWEEN 2 AND 14
GROUP BY ALL
