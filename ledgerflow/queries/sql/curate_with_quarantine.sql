SELECT row_no, faults() = '' AS accepted, faults() AS bad_fields, unnest(if(faults() = '', typed_claim(), NULL))
FROM expense_rows
