SELECT
    leg_id,
    count(*) AS messages,
    first(first_segment_departure_time_raw ORDER BY sent_at, msg_partition, msg_offset) AS original_departure,
    last(first_segment_departure_time_raw ORDER BY sent_at, msg_partition, msg_offset) AS current_departure,
    last(first_segment_equipment_description ORDER BY sent_at, msg_partition, msg_offset) AS current_equipment,
    max(sent_at) AS last_sent_at,
    epoch(date_trunc('second', current_departure) - date_trunc('second', original_departure)) / 60 AS shift_minutes
FROM {{departure_days}}
WHERE leg_id <> 'NULL'
GROUP BY leg_id
