-- One row per raw offer and column: its text, whether it can be read, and whether cleansing keeps the column.
SELECT
    row_no,
    raw,
    unnest(range(15)) AS column_no,
    unnest([
        {column_name: 'id', content: raw.id, is_read: raw.id <> '', is_kept: false},
        ('leg_id', raw.leg_id, leg_id IS NOT NULL, true),
        ('search_date', raw.search_date, search_date IS NOT NULL, false),
        ('flight_date', raw.flight_date, flight_date IS NOT NULL, true),
        ('starting_airport', raw.starting_airport, starting_airport IS NOT NULL, true),
        ('destination_airport', raw.destination_airport, destination_airport IS NOT NULL, true),
        ('travel_duration', raw.travel_duration, travel_duration IS NOT NULL, true),
        ('elapsed_days', raw.elapsed_days, elapsed_days IS NOT NULL, true),
        ('is_non_stop', raw.is_non_stop, is_non_stop IS NOT NULL, true),
        ('base_fare', raw.base_fare, base_fare IS NOT NULL, true),
        ('total_fare', raw.total_fare, total_fare IS NOT NULL, true),
        ('seats_remaining', raw.seats_remaining, seats_remaining IS NOT NULL, true),
        ('total_travel_distance', raw.total_travel_distance, total_travel_distance IS NOT NULL, true),
        ('segments_departure_time_epoch_seconds', raw.segments_departure_time_epoch_seconds, true, false),
        ('segments_arrival_time_epoch_seconds', raw.segments_arrival_time_epoch_seconds, true, false)
    ], recursive := true)
FROM (SELECT *, row_number() OVER () AS row_no FROM {{typed_raw_offers}})
