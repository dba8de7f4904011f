WITH totals AS (
    SELECT
        CASE grouping(starting_airport, destination_airport)
            WHEN 0 THEN 'route' WHEN 1 THEN 'airport' ELSE 'network'
        END AS report_level,
        first_day, starting_airport, destination_airport, count(*) AS offers, sum(total_fare) AS income
    FROM (SELECT *, date_trunc('month', flight_date) AS first_day FROM clean_offers)
    GROUP BY first_day, ROLLUP (starting_airport, destination_airport)
)
SELECT
    own.report_level, strftime(own.first_day, '%Y-%m') AS month, own.starting_airport, own.destination_airport,
    own.offers, own.income::DOUBLE AS total_income,
    100 * (own.income - earlier.income)::DOUBLE / earlier.income::DOUBLE AS growth_percentage
FROM totals AS own
LEFT JOIN totals AS earlier
    ON earlier.starting_airport IS NOT DISTINCT FROM own.starting_airport
    AND earlier.destination_airport IS NOT DISTINCT FROM own.destination_airport
    AND earlier.first_day + INTERVAL 1 MONTH = own.first_day
    AND earlier.income > 0
