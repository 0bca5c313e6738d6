SELECT row_no, as_party(sgpartido) AS sgpartido, as_state(sguf) AS sguf,
       as_label(txtdescricao) AS txtdescricao, as_label(txttrecho) AS txttrecho
FROM expense_rows
