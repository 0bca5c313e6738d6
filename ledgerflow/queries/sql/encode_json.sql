SELECT * FROM json_of_raw
