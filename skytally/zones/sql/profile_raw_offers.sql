WITH cells AS (
    SELECT *, count(*) FILTER (is_kept AND NOT is_read) OVER (PARTITION BY row_no) AS faults
    FROM {{raw_offer_cells}}
)
SELECT
    column_name,
    count(row_no) AS row_count,
    count(row_no) FILTER (coalesce(content, '') = '') AS missing_count,
    count(*) FILTER (content <> '' AND NOT is_read) AS unreadable_count,
    count(*) FILTER (is_kept AND NOT is_read AND faults = 1) AS sole_fault_count,
    count(DISTINCT content) AS distinct_count,
    max(length(content))::INTEGER AS max_length
FROM (DESCRIBE FROM raw_offers) LEFT JOIN cells USING (column_name)
GROUP BY column_name
