-- The cleansed offers with their search date, which may be null.
SELECT * EXCLUDE (raw)
FROM {{typed_raw_offers}}
WHERE COLUMNS(* EXCLUDE (raw, search_date)) IS NOT NULL
