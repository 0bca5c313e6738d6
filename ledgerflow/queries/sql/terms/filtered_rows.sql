WITH cells AS (UNPIVOT expense_rows ON {source_fields} INTO NAME field VALUE wanted),
conditions AS (SELECT scan_id, len(filters) AS n, unnest(filters, recursive := true) FROM api_scans),
matches AS (
  SELECT scan_id, row_no FROM conditions JOIN cells USING (field, wanted) GROUP BY scan_id, row_no, n HAVING count(*) = n
  UNION ALL
  SELECT scan_id, row_no FROM api_scans, expense_rows WHERE coalesce(len(filters), 0) = 0
)
SELECT * FROM matches JOIN expense_rows USING (row_no)
