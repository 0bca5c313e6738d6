SELECT row_no, unnest(typed_claim()) FROM expense_rows WHERE faults() = ''
