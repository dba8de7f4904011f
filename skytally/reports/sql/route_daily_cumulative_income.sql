SELECT
    starting_airport, destination_airport, flight_date,
    sum(total_fare)::DOUBLE AS total_income,
    (sum(sum(total_fare)) OVER (PARTITION BY starting_airport, destination_airport ORDER BY flight_date))::DOUBLE
        AS cum_total_fare
FROM clean_offers
GROUP BY starting_airport, destination_airport, flight_date
