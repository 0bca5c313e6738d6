SELECT id, {typed_fields} FROM curated_expenses
