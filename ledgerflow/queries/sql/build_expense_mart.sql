WITH used AS (
  SELECT load_no, row_no, nullif(nudeputadoid, '') AS member, nullif(txnomeparlamentar, '') AS member_spelling,
         tax_digits() AS tax_id, nullif(txtfornecedor, '') AS supplier_spelling, booked_month() AS month, typed_claim() AS typed
  FROM (SELECT 1 AS load_no, * FROM prior_expense_rows UNION ALL SELECT 2, * FROM expense_rows)
  WHERE faults() = ''
), spellings AS (
  SELECT kind, value, spelling, load_no, count(*) AS n
  FROM (SELECT 'member' AS kind, member AS value, member_spelling AS spelling, load_no FROM used
        UNION ALL SELECT 'supplier', tax_id, supplier_spelling, load_no FROM used
        UNION ALL SELECT 'category', nullif(typed.txtdescricao, ''), NULL, load_no FROM used)
  WHERE value IS NOT NULL GROUP BY ALL
), dimensions AS (
  SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY min(load_no), value) AS surrogate,
         first(spelling ORDER BY spelling IS NULL, load_no DESC, n DESC, spelling) AS name
  FROM spellings GROUP BY kind, value
)
SELECT row_no, coalesce(m.surrogate, 0) AS member_key, coalesce(s.surrogate, 0) AS supplier_key,
       coalesce(c.surrogate, 0) AS category_key, member AS nudeputadoid, m.name AS member_name, tax_id,
       s.name AS supplier_name, month, unnest(typed)
FROM used
LEFT JOIN dimensions m ON m.kind = 'member' AND m.value = member
LEFT JOIN dimensions s ON s.kind = 'supplier' AND s.value = tax_id
LEFT JOIN dimensions c ON c.kind = 'category' AND c.value = typed.txtdescricao
WHERE load_no = 2
