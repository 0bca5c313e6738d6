WITH standing AS (
  SELECT run, idedocumento AS doc_number, coalesce(numparcela, '') AS doc_part, [{source_fields}] AS texts, {source_fields}
  FROM (SELECT 1 AS run, * FROM prior_expense_rows UNION ALL SELECT 2, * FROM expense_rows) WHERE has_document()
  QUALIFY row_number() OVER (PARTITION BY run, doc_number, doc_part ORDER BY row_no DESC) = 1
)
SELECT doc_number, doc_part,
       CAST(old.run IS NOT NULL AS BIGINT) + CAST(old.texts IS DISTINCT FROM new.texts AS BIGINT) AS n_messages,
       if(old.texts IS DISTINCT FROM new.texts, 2, 1) AS last_run, new.run IS NOT NULL AS in_replica,
       {source_fields:new.@}
FROM (SELECT * FROM standing WHERE run = 1) AS old
FULL JOIN (SELECT * FROM standing WHERE run = 2) AS new USING (doc_number, doc_part)
