-- The decoded messages that have a departure time, with its UTC date.
SELECT *, first_segment_departure_time_raw::DATE AS departure_day
FROM {{decoded_messages}}
WHERE first_segment_departure_time_raw IS NOT NULL
