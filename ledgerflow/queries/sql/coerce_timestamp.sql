SELECT row_no, as_time(datemissao) AS datemissao FROM expense_rows
