SELECT
    starting_airport, destination_airport,
    min(travel_duration) AS min_travel_duration,
    max(travel_duration) AS max_travel_duration,
    avg(travel_duration) AS avg_travel_duration
FROM clean_offers
GROUP BY ALL
