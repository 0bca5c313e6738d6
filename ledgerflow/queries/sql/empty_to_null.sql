SELECT row_no, nullif(datemissao, '') AS datemissao FROM expense_rows
