SELECT numano, sgpartido, count(*) AS n_expenses, total(vlrliquido) AS net_total, total(vlrrestituicao) AS refund_total
FROM valid_rows GROUP BY numano, sgpartido
