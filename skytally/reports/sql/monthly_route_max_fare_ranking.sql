WITH routes AS (
    SELECT starting_airport, destination_airport, strftime(flight_date, '%Y-%m') AS month, max(total_fare) AS highest
    FROM clean_offers
    GROUP BY ALL
)
SELECT
    starting_airport, destination_airport, month, highest::DOUBLE AS max_total_fare,
    (row_number() OVER (PARTITION BY month ORDER BY highest DESC, starting_airport, destination_airport))::INTEGER
        AS fare_rank
FROM routes
