WITH legs AS {{utc_segments}}, both_segments AS (
    SELECT false AS is_second, COLUMNS('^first_segment_(.*)') AS '\1' FROM legs
    UNION ALL BY NAME
    SELECT true AS is_second, COLUMNS('^second_segment_(.*)') AS '\1' FROM legs
)
SELECT
    is_second,
    nullif(airline_name, 'NULL') AS airline_name,
    nullif(equipment_description, 'NULL') AS equipment_description,
    nullif(departure_airport_code, 'NULL') AS from_airport,
    nullif(arrival_airport_code, 'NULL') AS to_airport,
    departure_time_raw AS departure_time,
    arrival_time_raw AS arrival_time,
    duration_in_seconds AS flying_seconds,
    distance
FROM both_segments
