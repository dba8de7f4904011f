-- The segment table with its instants as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(first_segment_departure_time_raw)) AS first_segment_departure_time_raw,
    make_timestamp(epoch_us(second_segment_departure_time_raw)) AS second_segment_departure_time_raw,
    make_timestamp(epoch_us(first_segment_arrival_time_raw)) AS first_segment_arrival_time_raw,
    make_timestamp(epoch_us(second_segment_arrival_time_raw)) AS second_segment_arrival_time_raw
)
FROM flight_segments
