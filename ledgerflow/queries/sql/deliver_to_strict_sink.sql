SELECT row_no, strict_refusal() IS NULL AS stored, strict_refusal() AS reason, {source_fields} FROM sized_rows
