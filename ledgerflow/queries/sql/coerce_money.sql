SELECT row_no, as_money(vlrliquido) AS vlrliquido, as_money(vlrrestituicao) AS vlrrestituicao FROM expense_rows
