WITH weeks AS (
    SELECT
        starting_airport, destination_airport,
        ((flight_date - search_date) // 7)::INTEGER AS weeks_ahead,
        count(*) AS offers,
        min(total_fare) AS min_total_fare,
        avg(total_fare) AS avg_total_fare,
        avg(seats_remaining) AS avg_seats_remaining,
        (sum(total_fare) * 100)::HUGEINT AS cents
    FROM {{quotes}}
    WHERE total_fare > 0 AND search_date <= flight_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE (cents),
    row_number() OVER (
        PARTITION BY starting_airport, destination_airport
        ORDER BY cents // offers, cents % offers * 1000000000000000000000000 // offers, weeks_ahead
    ) = 1 AS is_best_week
FROM weeks
