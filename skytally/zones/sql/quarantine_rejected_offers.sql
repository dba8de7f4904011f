SELECT
    any_value(raw.id) AS id,
    any_value(raw.leg_id) AS leg_id,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (coalesce(content, '') = ''), '')
        AS missing_columns,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (content <> ''), '') AS unreadable_columns
FROM {{raw_offer_cells}}
WHERE is_kept AND NOT is_read
GROUP BY row_no
