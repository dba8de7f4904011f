WITH daily AS (
    SELECT leg_id, search_date, min(total_fare) AS total_fare FROM {{quotes}} GROUP BY ALL
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY leg_id ORDER BY search_date)
            - row_number() OVER (PARTITION BY leg_id, total_fare ORDER BY search_date) AS run
    FROM daily
), runs AS (
    SELECT leg_id, total_fare, run, min(search_date) AS valid_from, count(*)::INTEGER AS search_days
    FROM numbered
    GROUP BY ALL
)
SELECT
    leg_id, valid_from, lead(valid_from) OVER leg AS valid_to,
    total_fare, lag(total_fare) OVER leg AS previous_fare, search_days
FROM runs
WINDOW leg AS (PARTITION BY leg_id ORDER BY valid_from)
