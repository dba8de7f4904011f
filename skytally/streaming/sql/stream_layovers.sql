SELECT
    leg_id, starting_airport, destination_airport, first_segment_arrival_airport_code,
    first_segment_arrival_time_raw, second_segment_departure_time_raw, diff_in_minutes
FROM {{message_layovers}} JOIN clean_offers USING (leg_id)
WHERE NOT is_non_stop
