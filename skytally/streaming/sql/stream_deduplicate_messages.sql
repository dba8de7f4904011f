SELECT DISTINCT ON (payload) id, leg_id, first_segment_airline_name, first_segment_departure_time_raw
FROM {{decoded_messages}}
WHERE octet_length(payload) > 0
