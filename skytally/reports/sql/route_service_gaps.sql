WITH days AS (SELECT DISTINCT starting_airport, destination_airport, flight_date FROM clean_offers)
SELECT
    starting_airport, destination_airport,
    served.flight_date + 1 AS first_day,
    min(later.flight_date) - 1 AS last_day,
    (last_day - first_day + 1)::INTEGER AS days
FROM days AS served JOIN days AS later USING (starting_airport, destination_airport)
WHERE later.flight_date > served.flight_date
GROUP BY starting_airport, destination_airport, served.flight_date
HAVING min(later.flight_date) - served.flight_date > 7
