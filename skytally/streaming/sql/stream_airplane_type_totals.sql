SELECT
    first_segment_airline_name, first_segment_equipment_description,
    count(*) AS num_of_flights,
    sum(first_segment_duration_in_seconds) / 60 AS total_time_flying,
    sum(first_segment_distance)::BIGINT AS total_distance
FROM {{decoded_messages}}
WHERE first_segment_equipment_description <> 'NULL'
GROUP BY ALL
