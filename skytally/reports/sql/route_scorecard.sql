SELECT
    starting_airport, destination_airport,
    count(*) AS offers,
    count(DISTINCT leg_id) AS legs,
    100 * count(*) FILTER (is_non_stop) / count(*) AS non_stop_percentage,
    avg(total_fare) FILTER (is_non_stop) AS avg_non_stop_fare,
    avg(total_fare) FILTER (NOT is_non_stop) AS avg_connecting_fare,
    (sum(total_fare) FILTER (total_travel_distance > 0))::DOUBLE
        / sum(total_travel_distance) FILTER (total_travel_distance > 0) AS fare_per_mile,
    list(travel_duration ORDER BY travel_duration)[(count(*) + 1) // 2] AS median_duration
FROM clean_offers
GROUP BY ALL
