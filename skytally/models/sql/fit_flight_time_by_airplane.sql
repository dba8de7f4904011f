WITH moments AS (
    SELECT
        equipment_description, count(*) AS flights, sum(x) AS sum_x, sum(y) AS sum_y,
        nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
        nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
        (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM (SELECT equipment_description, distance::HUGEINT AS x, flying_seconds::HUGEINT AS y FROM {{flown_segments}})
    WHERE equipment_description IS NOT NULL AND x > 0 AND y > 0
    GROUP BY ALL
)
SELECT
    equipment_description, flights,
    (sum_y - xy / xx * sum_x) / flights / 60 AS intercept_minutes,
    xy / xx / 60 AS minutes_per_mile,
    xy * xy / xx / yy AS r_squared
FROM moments
