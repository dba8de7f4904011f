SELECT
    airline_name, equipment_description,
    count(*) AS num_of_flights,
    count(*) FILTER (is_second) AS second_segment_flights,
    sum(flying_seconds) / 60 AS total_time_flying,
    sum(distance)::BIGINT AS total_distance,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY airline_name) AS fleet_percentage
FROM {{flown_segments}}
WHERE equipment_description IS NOT NULL
GROUP BY airline_name, equipment_description
