SELECT * EXCLUDE (sent_at, payload) FROM {{decoded_messages}}
