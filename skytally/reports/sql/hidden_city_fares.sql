WITH stops AS (
    SELECT leg_id, first_segment_arrival_airport_code AS stop
    FROM flight_segments
    WHERE stop <> 'NULL' AND second_segment_arrival_airport_code <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY id DESC NULLS LAST, stop) = 1
), direct AS (
    SELECT starting_airport, destination_airport AS stop, flight_date, min(total_fare) AS non_stop_fare
    FROM clean_offers
    WHERE is_non_stop AND total_fare > 0
    GROUP BY ALL
)
SELECT
    starting_airport, stop AS destination_airport, flight_date, non_stop_fare,
    total_fare AS through_fare, leg_id, offer.destination_airport AS ticketed_to,
    (non_stop_fare - total_fare)::DECIMAL(19, 2) AS saving
FROM clean_offers AS offer
JOIN stops USING (leg_id)
JOIN direct USING (starting_airport, stop, flight_date)
WHERE NOT is_non_stop AND stop <> ticketed_to AND total_fare > 0 AND total_fare < non_stop_fare
QUALIFY row_number() OVER (
    PARTITION BY starting_airport, stop, flight_date ORDER BY total_fare, leg_id, ticketed_to
) = 1
