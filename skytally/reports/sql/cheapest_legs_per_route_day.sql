WITH legs AS (
    SELECT DISTINCT ON (starting_airport, destination_airport, flight_date, leg_id) *
    FROM clean_offers
    WHERE total_fare > 0
    ORDER BY total_fare, travel_duration
)
SELECT
    starting_airport, destination_airport, flight_date,
    (row_number() OVER (
        PARTITION BY starting_airport, destination_airport, flight_date ORDER BY total_fare, travel_duration, leg_id
    ))::INTEGER AS price_rank,
    leg_id, total_fare, travel_duration
FROM legs
QUALIFY price_rank <= 3
