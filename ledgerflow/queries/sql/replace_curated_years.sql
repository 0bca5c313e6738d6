SELECT id, {typed_fields} FROM curated_expenses WHERE numano NOT IN (2023, 2024)
UNION ALL
SELECT (SELECT last_id FROM last_stored) + row_number() OVER (ORDER BY row_no), {typed_fields}
FROM valid_rows WHERE numano IN (2023, 2024)
