SELECT * FROM json_messages WHERE reason IS NULL
