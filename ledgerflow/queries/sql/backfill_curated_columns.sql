WITH candidates AS (
  SELECT DISTINCT export, typed_claim() AS typed,
         struct_pack(idedocumento, numparcela, nummes, nudeputadoid, txtcnpjcpf, txtfornecedor) AS added
  FROM (SELECT 'current' AS export, * FROM expense_rows UNION ALL SELECT 'prior', * FROM prior_expense_rows)
  WHERE faults() = ''
), fills AS (
  SELECT typed, if(count(*) = 1, export, 'ambiguous') AS status, if(count(*) = 1, any_value(added), NULL) AS added
  FROM candidates GROUP BY typed, export
  QUALIFY row_number() OVER (PARTITION BY typed ORDER BY export) = 1
)
SELECT id, coalesce(status, 'unmatched') AS fill_status, {typed_fields}, unnest(added)
FROM curated_expenses LEFT JOIN fills ON struct_pack({typed_fields}) IS NOT DISTINCT FROM typed
