WITH fares AS (
    SELECT leg_id, search_date, min(total_fare) AS total_fare FROM {{quotes}} GROUP BY ALL
)
SELECT DISTINCT ON (msg_partition, msg_offset)
    msg_partition, msg_offset, messages.leg_id, search_date, total_fare,
    (sent_at::DATE - search_date)::INTEGER AS quote_age_days
FROM {{decoded_messages}} AS messages
LEFT JOIN fares ON fares.leg_id = messages.leg_id AND search_date < sent_at::DATE
ORDER BY search_date DESC
