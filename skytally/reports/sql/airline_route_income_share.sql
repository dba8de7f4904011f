WITH airlines AS (
    SELECT DISTINCT ON (leg_id) leg_id, first_segment_airline_name AS airline_name
    FROM flight_segments
    WHERE first_segment_airline_name <> 'NULL'
    ORDER BY id DESC NULLS LAST, first_segment_airline_name
), shares AS (
    SELECT starting_airport, destination_airport, airline_name, count(*) AS offers, sum(total_fare) AS income
    FROM clean_offers LEFT JOIN airlines USING (leg_id)
    WHERE total_fare > 0
    GROUP BY ALL
)
SELECT
    starting_airport, destination_airport, airline_name, offers, income::DOUBLE AS total_income,
    100 * income::DOUBLE / (sum(income) OVER route)::DOUBLE AS income_percentage,
    (rank() OVER (route ORDER BY income DESC))::INTEGER AS airline_rank
FROM shares
WINDOW route AS (PARTITION BY starting_airport, destination_airport)
