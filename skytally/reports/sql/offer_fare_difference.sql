SELECT
    leg_id, starting_airport, destination_airport, total_fare::DOUBLE AS total_fare,
    (total_fare::DECIMAL(38, 2) * count(*) OVER route - sum(total_fare) OVER route)::DOUBLE
        / count(*) OVER route AS fare_difference
FROM clean_offers
WINDOW route AS (PARTITION BY starting_airport, destination_airport)
