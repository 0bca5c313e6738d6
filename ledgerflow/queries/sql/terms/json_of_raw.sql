SELECT id, CAST(json_merge_patch('{}', json_object('id', id, {source_fields:'@', @})) AS VARCHAR) AS message
FROM raw_expenses
