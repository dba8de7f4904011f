SELECT
    starting_airport, destination_airport, total_travel_distance,
    min(total_travel_distance) OVER route AS min_travel_distance,
    max(total_travel_distance) OVER route AS max_travel_distance
FROM clean_offers
WINDOW route AS (PARTITION BY starting_airport, destination_airport)
