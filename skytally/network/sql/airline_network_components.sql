WITH RECURSIVE links AS (
    SELECT DISTINCT
        airline_name,
        date_trunc('week', departure_time)::DATE AS week_start,
        unnest([from_airport, to_airport]) AS member,
        unnest([to_airport, from_airport]) AS neighbour
    FROM {{flown_segments}}
    WHERE airline_name IS NOT NULL AND from_airport IS NOT NULL AND to_airport IS NOT NULL
        AND departure_time IS NOT NULL
), reachable AS (
    SELECT airline_name, week_start, member AS airport, member FROM links
    UNION
    SELECT airline_name, week_start, airport, neighbour
    FROM reachable JOIN links USING (airline_name, week_start, member)
)
SELECT airline_name, week_start, airport, min(member) AS component, count(*)::INTEGER AS component_size
FROM reachable
GROUP BY ALL
