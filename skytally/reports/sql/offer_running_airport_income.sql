SELECT
    leg_id, starting_airport, strftime(flight_date, '%Y-%m') AS month, total_fare::DOUBLE AS total_fare,
    (sum(total_fare) OVER (PARTITION BY starting_airport ORDER BY flight_date, total_fare, leg_id))::DOUBLE
        AS cumulative_income
FROM clean_offers
