WITH quartiles AS (
    SELECT
        starting_airport, destination_airport,
        list(total_fare ORDER BY total_fare)[(count(*) + 3) // 4] AS lower_quartile,
        list(total_fare ORDER BY total_fare)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM clean_offers
    GROUP BY ALL
), margins AS (
    SELECT *, 3 * (upper_quartile::DECIMAL(30, 2) - lower_quartile) AS margin FROM quartiles
)
SELECT
    leg_id, starting_airport, destination_airport, flight_date, total_fare, lower_quartile, upper_quartile,
    CASE WHEN total_fare < lower_quartile THEN 'low' ELSE 'high' END AS side
FROM clean_offers JOIN margins USING (starting_airport, destination_airport)
WHERE margin > 0 AND total_fare NOT BETWEEN lower_quartile - margin AND upper_quartile + margin
