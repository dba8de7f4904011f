WITH candidates AS (
    SELECT leg_id, NULL::DATE AS search_date, total_fare, seats_remaining FROM clean_offers
    UNION ALL
    SELECT leg_id, search_date, total_fare, seats_remaining FROM {{quotes}}
)
SELECT
    *,
    CASE
        WHEN search_date IS NULL THEN 'kept'
        WHEN leg_id IN (SELECT leg_id FROM clean_offers) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY search_date DESC NULLS LAST, total_fare, seats_remaining) = 1
