SELECT *, strlen(concat({source_fields})) AS row_bytes FROM expense_rows
