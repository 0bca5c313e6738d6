SELECT row_no, coalesce(sgpartido, '') AS sgpartido, coalesce(sguf, '') AS sguf,
       coalesce(txtdescricao, '') AS txtdescricao, coalesce(txttrecho, '') AS txttrecho
FROM expense_rows
