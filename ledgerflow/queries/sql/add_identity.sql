SELECT row_no, (SELECT last_id FROM last_stored) + row_number() OVER (ORDER BY row_no) AS id FROM expense_rows
