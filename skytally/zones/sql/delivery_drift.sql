WITH offers AS (
    SELECT starting_airport, strftime(flight_date, '%Y-%m') AS month, total_fare, is_new
    FROM (SELECT *, false AS is_new FROM clean_offers UNION ALL SELECT *, true FROM {{cleanse_offers}})
), shares AS (
    SELECT
        *,
        sum((NOT is_new)::INTEGER) OVER cheaper / nullif(sum((NOT is_new)::INTEGER) OVER alike, 0) AS stored_share,
        sum(is_new::INTEGER) OVER cheaper / nullif(sum(is_new::INTEGER) OVER alike, 0) AS delivered_share
    FROM offers
    WINDOW alike AS (PARTITION BY starting_airport, month),
        cheaper AS (PARTITION BY starting_airport, month ORDER BY floor(total_fare))
)
SELECT
    starting_airport, month,
    count(*) FILTER (NOT is_new) AS stored_offers,
    count(*) FILTER (is_new) AS delivered_offers,
    avg(total_fare) FILTER (NOT is_new) AS stored_avg_fare,
    avg(total_fare) FILTER (is_new) AS delivered_avg_fare,
    max(abs(stored_share - delivered_share)) AS fare_distance,
    CASE
        WHEN delivered_offers = 0 THEN 'missing'
        WHEN stored_offers = 0 THEN 'new'
        WHEN fare_distance > greatest(0.2, sqrt(-ln(0.0005) / 2 * (1 / stored_offers + 1 / delivered_offers)))
            THEN 'drifted'
        ELSE 'steady'
    END AS status
FROM shares
GROUP BY starting_airport, month
