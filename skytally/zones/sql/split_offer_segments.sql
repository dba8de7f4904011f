WITH usual AS (
    SELECT leg_id, string_split(departs, '||') AS departures, string_split(arrives, '||') AS arrivals
    FROM (
        SELECT leg_id, segments_departure_time_epoch_seconds AS departs, segments_arrival_time_epoch_seconds AS arrives
        FROM raw_offers
    )
    WHERE leg_id <> ''
        AND regexp_full_match(departs || '||' || arrives, '[0-9]{1,10}(\|\|[0-9]{1,10})*')
        AND len(departures) = len(arrivals)
    GROUP BY leg_id, departs, arrives
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY count(*) DESC, departs, arrives) = 1
), flights AS (
    SELECT
        leg_id, generate_subscripts(departures, 1)::INTEGER AS segment_no, len(departures)::INTEGER AS segments,
        unnest(departures)::BIGINT AS departure, unnest(arrivals)::BIGINT AS arrival
    FROM usual
)
SELECT
    leg_id, segment_no, segments,
    make_timestamp(departure * 1000000) AS departure_time,
    make_timestamp(arrival * 1000000) AS arrival_time,
    (arrival - departure) / 60 AS flight_minutes,
    (departure - lag(arrival) OVER (PARTITION BY leg_id ORDER BY segment_no)) / 60 AS layover_minutes
FROM flights
