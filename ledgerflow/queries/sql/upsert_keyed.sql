SELECT idedocumento AS id, from_load, row_no, {source_fields}
FROM (SELECT 'prior' AS from_load, * FROM prior_expense_rows UNION ALL SELECT 'current', * FROM expense_rows)
WHERE idedocumento <> ''
QUALIFY row_number() OVER (PARTITION BY idedocumento ORDER BY from_load = 'current' DESC, row_no DESC) = 1
