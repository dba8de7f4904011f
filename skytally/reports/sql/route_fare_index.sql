WITH weeks AS (
    SELECT
        leg_id, starting_airport, destination_airport,
        date_trunc('week', search_date)::DATE AS search_week, min(total_fare)::DOUBLE AS fare
    FROM {{quotes}}
    WHERE total_fare > 0
    GROUP BY ALL
), links AS (
    SELECT
        starting_airport, destination_airport, later.search_week,
        count(*) AS matched_legs, geomean(later.fare / earlier.fare) AS weekly_factor
    FROM weeks AS later JOIN weeks AS earlier USING (leg_id, starting_airport, destination_airport)
    WHERE later.search_week = earlier.search_week + 7
    GROUP BY starting_airport, destination_airport, later.search_week
)
SELECT
    *,
    100 * product(weekly_factor) OVER (PARTITION BY starting_airport, destination_airport ORDER BY search_week)
        AS fare_index
FROM links
