-- The decoded messages with their layover in minutes.
SELECT
    *,
    epoch(date_trunc('second', second_segment_departure_time_raw)
        - date_trunc('second', first_segment_arrival_time_raw)) / 60 AS diff_in_minutes
FROM {{decoded_messages}}
