WITH days AS (
    FROM {{quotes}}
    WHERE total_fare > 0 AND seats_remaining >= 0
    QUALIFY row_number() OVER (
        PARTITION BY leg_id, starting_airport, destination_airport, flight_date, search_date
        ORDER BY total_fare, seats_remaining
    ) = 1
), steps AS (
    SELECT *, greatest(lag(seats_remaining) OVER searches - seats_remaining, 0) AS sold
    FROM days
    WINDOW searches AS (PARTITION BY leg_id, starting_airport, destination_airport, flight_date ORDER BY search_date)
    QUALIFY lag(total_fare) OVER searches = total_fare
)
SELECT
    starting_airport, destination_airport, strftime(flight_date, '%Y-%m') AS month,
    count(*) AS comparisons,
    sum(sold)::BIGINT AS seats_sold,
    sum(sold * total_fare::DECIMAL(28, 2))::DOUBLE AS sales_income
FROM steps
GROUP BY ALL
