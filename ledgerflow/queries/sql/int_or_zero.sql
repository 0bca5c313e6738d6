SELECT row_no, as_integer(numano) AS numano, as_integer(nucarteiraparlamentar) AS nucarteiraparlamentar FROM expense_rows
