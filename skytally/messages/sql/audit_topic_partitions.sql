WITH compared AS (
    SELECT
        *,
        msg_offset - lag(msg_offset) OVER in_order - 1 AS gap,
        max(sent_at) OVER in_order AS latest
    FROM flight_messages
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT
    msg_partition,
    make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
    count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(gap), 0)::BIGINT AS skipped_offsets,
    count(*) FILTER (sent_at < latest) AS out_of_order
FROM compared
GROUP BY ALL
