SELECT * FROM {{valid_raw_offers}} WHERE search_date IS NOT NULL
