SELECT * FROM latest_valid_messages
