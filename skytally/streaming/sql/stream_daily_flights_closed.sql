SELECT first_segment_airline_name, departure_day, count(*) AS flights_count
FROM {{departure_days}}
WHERE sent_at < departure_day + 2
    AND departure_day + 2 <= (SELECT make_timestamp(epoch_us(max(sent_at))) FROM flight_messages)
GROUP BY ALL
