SELECT
    row_number() OVER (
        ORDER BY starting_airport, flight_date, total_fare DESC, destination_airport, leg_id
    ) AS row_position,
    starting_airport, flight_date, total_fare, destination_airport, leg_id
FROM clean_offers
