SELECT
    id,
    nullif(coalesce(leg_id, 'NULL'), '') AS leg_id,
    COLUMNS('_time_raw$'),
    nullif(coalesce(COLUMNS('^(.*_(?:airport_code|airline_name|airline_code|description))$'), 'NULL'), '') AS '\1',
    COLUMNS('_(duration_in_seconds|distance)$'),
    nullif(coalesce(first_segment_cabin_code, 'NULL'), '') AS first_segment_cabin_code
FROM {{utc_segments}}
