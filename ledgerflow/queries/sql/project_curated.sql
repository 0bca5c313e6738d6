SELECT row_no, {typed_fields} FROM expense_rows
