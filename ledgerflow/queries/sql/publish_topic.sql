SELECT 'expense_claims' AS topic, true AS is_bare, message FROM json_of_raw
