-- Each step holds the best chains so far, and goes on only if the step before has improved one.
WITH RECURSIVE prices AS (
    SELECT
        strftime(flight_date, '%Y-%m') AS month, starting_airport AS src, destination_airport AS dst,
        min(total_fare)::DECIMAL(38, 2) AS price
    FROM clean_offers
    WHERE total_fare > 0 AND starting_airport <> destination_airport
    GROUP BY ALL
), moves AS (
    SELECT month, src AS via, dst, price, 1 AS ticket FROM prices
    UNION
    SELECT month, dst, dst, 0, 0 FROM prices
), chains AS (
    SELECT month, src, dst, price AS fare, 1 AS tickets, 1 AS step FROM prices
    UNION ALL
    SELECT
        month, src, moves.dst, min(fare + price),
        first(tickets + ticket ORDER BY fare + price, tickets + ticket), step + 1
    FROM (SELECT *, dst AS via FROM chains QUALIFY max(tickets) OVER (PARTITION BY month) = step)
    JOIN moves USING (month, via)
    WHERE moves.dst <> src
    GROUP BY month, src, moves.dst, step
)
SELECT DISTINCT ON (month, src, dst)
    month, src AS starting_airport, dst AS destination_airport,
    fare::DOUBLE AS cheapest_fare, tickets, price::DOUBLE AS direct_fare
FROM chains LEFT JOIN prices USING (month, src, dst)
ORDER BY step DESC
