WITH examined AS (
    SELECT
        msg_partition, msg_offset, len(texts)::INTEGER AS fields,
        CASE
            WHEN texts[1] <> 'NULL' AND integers[1] IS NULL THEN 'id'
            WHEN texts[3] <> 'NULL' AND instants[3] IS NULL THEN 'first_segment_departure_time_raw'
            WHEN texts[4] <> 'NULL' AND instants[4] IS NULL THEN 'second_segment_departure_time_raw'
            WHEN texts[5] <> 'NULL' AND instants[5] IS NULL THEN 'first_segment_arrival_time_raw'
            WHEN texts[6] <> 'NULL' AND instants[6] IS NULL THEN 'second_segment_arrival_time_raw'
            WHEN texts[17] <> 'NULL' AND small[17] IS NULL THEN 'first_segment_duration_in_seconds'
            WHEN texts[18] <> 'NULL' AND small[18] IS NULL THEN 'second_segment_duration_in_seconds'
            WHEN texts[19] <> 'NULL' AND small[19] IS NULL THEN 'first_segment_distance'
            WHEN texts[20] <> 'NULL' AND small[20] IS NULL THEN 'second_segment_distance'
        END AS unreadable,
        CASE
            WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN line IS NULL OR NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') THEN 'bad_text'
            WHEN fields < 21 THEN 'too_few_fields'
            WHEN fields > 21 THEN 'too_many_fields'
            WHEN unreadable IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM (SELECT *, [try_cast(number AS INTEGER) FOR number IN integers] AS small FROM {{message_fields}})
)
SELECT
    msg_partition, msg_offset, reason,
    CASE WHEN reason NOT IN ('empty', 'bad_text') THEN fields END AS field_count,
    CASE WHEN reason = 'bad_value' THEN unreadable END AS bad_column
FROM examined
WHERE reason IS NOT NULL
