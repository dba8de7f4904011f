WITH delivered AS (
    SELECT *, strftime(flight_date, '%Y-%m') AS month, true AS reloaded FROM {{cleanse_offers}}
), stored AS (
    SELECT *, strftime(flight_date, '%Y-%m') AS month, false AS reloaded FROM clean_offers
)
SELECT month, starting_airport, count(*) AS offers, sum(total_fare)::DOUBLE AS total_income, reloaded
FROM (FROM delivered UNION ALL FROM stored WHERE month NOT IN (SELECT month FROM delivered))
GROUP BY ALL
