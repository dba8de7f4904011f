WITH airports AS (
    SELECT starting_airport, count(*) FILTER (is_non_stop) AS non_stop, count(*) AS offers
    FROM clean_offers
    GROUP BY ALL
)
SELECT
    starting_airport,
    100 * non_stop / offers AS non_stop_percentage,
    (rank() OVER (ORDER BY non_stop::HUGEINT * 1000000000000000000000000 // offers DESC))::INTEGER AS airport_rank
FROM airports
