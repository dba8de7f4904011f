WITH written AS (
    SELECT
        unnest([texts[9], texts[10], texts[7], texts[8]]) AS airport,
        unnest(instants[3:6]) AS instant,
        right(unnest(texts[3:6]), 6) AS zone
    FROM {{message_fields}}
    ANTI JOIN {{quarantine_malformed_messages}} USING (msg_partition, msg_offset)
), observed AS MATERIALIZED (
    SELECT airport, instant, min(zone[1:3]::INTEGER * 60 + (zone[1] || zone[5:6])::INTEGER) AS minutes
    FROM written
    WHERE regexp_full_match(zone, '[+-]\d\d:\d\d')
    GROUP BY ALL
), local_times AS (
    SELECT
        from_airport AS airport,
        departure_time + to_minutes(coalesce(
            (
                SELECT arg_max(minutes, instant) FROM observed AS o
                WHERE o.airport = from_airport AND instant <= departure_time
            ),
            (SELECT arg_min(minutes, instant) FROM observed AS o WHERE o.airport = from_airport)
        )) AS clock
    FROM {{flown_segments}}
    WHERE from_airport IS NOT NULL AND departure_time IS NOT NULL
)
SELECT airport, isodow(clock)::INTEGER AS local_weekday, hour(clock)::INTEGER AS local_hour, count(*) AS departures
FROM local_times
GROUP BY ALL
