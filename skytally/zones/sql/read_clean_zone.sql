SELECT * FROM clean_offers
