-- Every message with its metadata, its payload and its 21 typed fields.
SELECT
    msg_partition, msg_offset, sent_at, payload,
    integers[1] AS id,
    texts[2] AS leg_id,
    instants[3] AS first_segment_departure_time_raw,
    instants[4] AS second_segment_departure_time_raw,
    instants[5] AS first_segment_arrival_time_raw,
    instants[6] AS second_segment_arrival_time_raw,
    texts[7] AS first_segment_arrival_airport_code,
    texts[8] AS second_segment_arrival_airport_code,
    texts[9] AS first_segment_departure_airport_code,
    texts[10] AS second_segment_departure_airport_code,
    texts[11] AS first_segment_airline_name,
    texts[12] AS second_segment_airline_name,
    texts[13] AS first_segment_airline_code,
    texts[14] AS second_segment_airline_code,
    texts[15] AS first_segment_equipment_description,
    texts[16] AS second_segment_equipment_description,
    try_cast(integers[17] AS INTEGER) AS first_segment_duration_in_seconds,
    try_cast(integers[18] AS INTEGER) AS second_segment_duration_in_seconds,
    try_cast(integers[19] AS INTEGER) AS first_segment_distance,
    try_cast(integers[20] AS INTEGER) AS second_segment_distance,
    texts[21] AS first_segment_cabin_code
FROM {{message_fields}}
