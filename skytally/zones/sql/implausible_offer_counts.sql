WITH offers AS (
    SELECT *, strftime(flight_date, '%Y-%m') AS month, count(*) OVER (PARTITION BY month) AS all_offers
    FROM clean_offers
), breaches AS (
    SELECT *, 'fare_not_positive' AS rule FROM offers WHERE total_fare <= 0
    UNION ALL SELECT *, 'base_above_total' FROM offers WHERE base_fare > total_fare
    UNION ALL SELECT *, 'ends_where_it_starts' FROM offers WHERE starting_airport = destination_airport
    UNION ALL SELECT *, 'duration_not_positive' FROM offers WHERE travel_duration <= 0
    UNION ALL SELECT *, 'distance_not_positive' FROM offers WHERE total_travel_distance <= 0
    UNION ALL SELECT *, 'too_fast' FROM offers
        WHERE travel_duration > 0 AND total_travel_distance / travel_duration > 12
    UNION ALL SELECT *, 'negative_seats' FROM offers WHERE seats_remaining < 0
)
SELECT
    month, rule, count(*) AS offers, 100 * count(*) / any_value(all_offers) AS offer_percentage,
    sum(total_fare)::DOUBLE AS total_income
FROM breaches
GROUP BY month, rule
