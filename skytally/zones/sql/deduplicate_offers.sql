SELECT *, count(*) AS copies FROM clean_offers GROUP BY ALL
