WITH texts AS (
    SELECT
        id::VARCHAR AS id,
        leg_id,
        strftime(COLUMNS('_time_raw$'), '%Y-%m-%dT%H:%M:%S.%fZ'),
        COLUMNS('_(code|name|description|seconds|distance)$')::VARCHAR
    FROM {{utc_segments}}
)
SELECT array_to_string([
    CASE
        WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE coalesce(field, 'NULL')
    END
    FOR field IN fields
], ',') AS message
FROM (SELECT list_value(*COLUMNS(*)) AS fields FROM texts)
