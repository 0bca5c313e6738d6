SELECT *, tax_digits() AS tax_id, nullif(nudeputadoid, '') AS member, booked_month() AS month,
       coalesce(txtdescricao, '') AS category, as_integer(numano) AS year, as_time(datemissao) AS issued,
       as_money(vlrliquido) AS net, as_money(vlrdocumento) AS gross, as_money(vlrglosa) AS disallowed,
       as_money(vlrrestituicao) AS refund
FROM expense_rows
