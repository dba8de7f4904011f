SELECT * EXCLUDE (search_date) FROM {{valid_raw_offers}}
