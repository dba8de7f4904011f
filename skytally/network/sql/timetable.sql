SELECT DISTINCT from_airport, to_airport, departure_time, arrival_time
FROM {{flown_segments}}
WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL AND arrival_time > departure_time
