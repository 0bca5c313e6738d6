SELECT * EXCLUDE (turn) FROM pair_messages
