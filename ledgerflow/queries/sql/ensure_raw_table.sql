SELECT id, {source_fields} FROM raw_expenses
