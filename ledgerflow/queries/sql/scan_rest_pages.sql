SELECT * FROM api_records
