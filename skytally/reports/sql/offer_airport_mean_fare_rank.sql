WITH offers AS (
    SELECT starting_airport, sum(total_fare) OVER airport AS income, count(*) OVER airport AS n
    FROM clean_offers
    WINDOW airport AS (PARTITION BY starting_airport)
)
SELECT
    starting_airport,
    income::DOUBLE / n AS cum_avg_total_fare,
    rank() OVER (
        ORDER BY (income * 100)::HUGEINT // n, (income * 100)::HUGEINT % n * 1000000000000000000000000 // n
    ) AS airport_rank
FROM offers
