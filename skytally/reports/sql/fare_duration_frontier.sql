WITH points AS (
    SELECT
        starting_airport, destination_airport, flight_date, travel_duration, total_fare,
        count(*) AS offers, min(leg_id) AS leg_id
    FROM clean_offers
    WHERE total_fare > 0 AND travel_duration > 0
    GROUP BY ALL
)
SELECT * FROM points AS own
WHERE NOT EXISTS (
    FROM points AS rival
    WHERE rival.starting_airport = own.starting_airport
        AND rival.destination_airport = own.destination_airport
        AND rival.flight_date = own.flight_date
        AND rival.total_fare <= own.total_fare
        AND rival.travel_duration <= own.travel_duration
        AND (rival.total_fare < own.total_fare OR rival.travel_duration < own.travel_duration)
)
