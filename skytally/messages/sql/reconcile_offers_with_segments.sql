WITH claims AS (
    SELECT leg_id, starting_airport, destination_airport, is_non_stop, true AS is_offer FROM clean_offers
    UNION ALL
    SELECT
        leg_id,
        nullif(first_segment_departure_airport_code, 'NULL'),
        coalesce(
            nullif(second_segment_arrival_airport_code, 'NULL'), nullif(first_segment_arrival_airport_code, 'NULL')
        ),
        nullif(second_segment_arrival_airport_code, 'NULL') IS NULL,
        false
    FROM flight_segments
    WHERE leg_id <> 'NULL'
)
SELECT
    leg_id,
    count(*) FILTER (is_offer) AS offer_rows,
    count(*) FILTER (NOT is_offer) AS segment_rows,
    CASE
        WHEN segment_rows = 0 THEN 'offers_only'
        WHEN offer_rows = 0 THEN 'segments_only'
        WHEN count(DISTINCT starting_airport) > 1 OR count(DISTINCT destination_airport) > 1 THEN 'route_conflict'
        WHEN count(DISTINCT is_non_stop) > 1 THEN 'stops_conflict'
        ELSE 'consistent'
    END AS status
FROM claims
GROUP BY leg_id
