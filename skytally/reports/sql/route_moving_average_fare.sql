SELECT DISTINCT ON (starting_airport, destination_airport, flight_date)
    starting_airport, destination_airport, flight_date,
    count(*) OVER (route RANGE CURRENT ROW) AS offers,
    avg(total_fare) OVER (route RANGE CURRENT ROW) AS avg_fare,
    avg(total_fare) OVER (route RANGE INTERVAL 6 DAYS PRECEDING) AS avg_fare_7d,
    avg(total_fare) OVER route AS running_avg_fare
FROM clean_offers
WINDOW route AS (PARTITION BY starting_airport, destination_airport ORDER BY flight_date)
