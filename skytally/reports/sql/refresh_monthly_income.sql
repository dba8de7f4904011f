WITH stored AS {{airport_monthly_cumulative_income}}, everything AS (
    FROM clean_offers UNION ALL FROM {{cleanse_offers}}
), refreshed AS (
    WITH clean_offers AS (FROM everything) FROM {{airport_monthly_cumulative_income}}
)
SELECT
    refreshed.*,
    CASE
        WHEN stored.total_income IS NULL THEN 'inserted'
        WHEN stored.total_income = refreshed.total_income
            AND stored.cumulative_income = refreshed.cumulative_income THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM refreshed LEFT JOIN stored USING (starting_airport, month)
