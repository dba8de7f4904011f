SELECT starting_airport, destination_airport, sum(base_fare)::DOUBLE / count(*) AS avg_base_fare
FROM clean_offers
GROUP BY ALL
