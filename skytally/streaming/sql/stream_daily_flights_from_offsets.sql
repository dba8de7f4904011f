WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS first_offset
    FROM flight_messages
    WHERE epoch_us(sent_at) >= epoch_us(TIMESTAMP '2023-01-01')
    GROUP BY ALL
)
SELECT first_segment_airline_name, departure_day, count(*) AS flights_count
FROM {{departure_days}} JOIN starts USING (msg_partition)
WHERE msg_offset >= first_offset
GROUP BY ALL
