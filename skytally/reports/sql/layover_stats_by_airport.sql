WITH layovers AS (
    SELECT
        nullif(first_segment_arrival_airport_code, 'NULL') AS airport,
        strftime(first_segment_arrival_time_raw, '%Y-%m') AS month,
        epoch(date_trunc('second', second_segment_departure_time_raw)
            - date_trunc('second', first_segment_arrival_time_raw)) / 60 AS layover,
        nullif(first_segment_airline_name, 'NULL') <> nullif(second_segment_airline_name, 'NULL') AS changes
    FROM {{utc_segments}}
), airports AS (
    SELECT
        airport, month,
        count(*) AS connections,
        count(*) FILTER (layover < 0) AS impossible,
        count(*) FILTER (layover >= 0 AND layover < 45) AS tight,
        count(*) FILTER (changes) AS airline_changes,
        list(layover ORDER BY layover) FILTER (layover >= 0) AS possible
    FROM layovers
    WHERE airport IS NOT NULL AND layover IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (possible),
    list_avg(possible) AS avg_minutes,
    possible[(len(possible) + 1) // 2] AS median_minutes,
    possible[(9 * len(possible) + 9) // 10] AS p90_minutes
FROM airports
