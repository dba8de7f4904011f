-- Every message with its payload as "line", and each field as text, as an integer and as an instant.
WITH split AS (
    SELECT
        msg_partition, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, payload,
        try(decode(payload)) AS line,
        [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS texts
    FROM flight_messages
)
SELECT
    *,
    [try_cast(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT) FOR field IN texts] AS integers,
    [
        CASE WHEN part.clock NOT LIKE '0000%' AND part.hh || part.mm <= '1800' THEN
            try_cast(part.clock AS TIMESTAMP)
                - to_minutes((part.sign || '0' || part.hh)::INTEGER * 60 + (part.sign || '0' || part.mm)::INTEGER)
        END
        FOR part IN [
            regexp_extract(
                field,
                '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                    || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
                ['clock', 'sign', 'hh', 'mm']
            )
            FOR field IN texts[1:6]
        ]
    ] AS instants
FROM split
