SELECT id, {source_fields:CAST(@ AS VARCHAR) AS @}
FROM (SELECT id, {typed_fields:CAST(@ AS VARCHAR) AS @} FROM curated_expenses
      UNION ALL BY NAME SELECT {source_fields} FROM expense_rows WHERE false)
