SELECT msg_partition, msg_offset, leg_id, search_date, total_fare, seats_remaining
FROM {{decoded_messages}} JOIN {{quotes}} USING (leg_id)
WHERE sent_at::DATE - search_date BETWEEN 0 AND 7
