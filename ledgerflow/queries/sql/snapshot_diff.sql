WITH standing AS (
  SELECT is_new, idedocumento, coalesce(numparcela, '') AS instalment, vlrliquido, [{source_fields}] AS texts
  FROM (SELECT false AS is_new, * FROM prior_expense_rows UNION ALL SELECT true, * FROM expense_rows) WHERE has_document()
  QUALIFY row_number() OVER (PARTITION BY is_new, idedocumento, instalment ORDER BY row_no DESC) = 1
)
SELECT idedocumento, instalment AS numparcela,
       CASE WHEN old.texts IS NULL THEN 'added' WHEN new.texts IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       if(change_type = 'changed', array_to_string(list_sort(
         [[{source_fields:'@'}][i] FOR i IN range(1, 30) IF old.texts[i] IS DISTINCT FROM new.texts[i]]), ','), NULL) AS changed_fields,
       old.vlrliquido AS old_net, new.vlrliquido AS new_net
FROM (SELECT * FROM standing WHERE NOT is_new) AS old
FULL JOIN (SELECT * FROM standing WHERE is_new) AS new USING (idedocumento, instalment)
WHERE old.texts IS DISTINCT FROM new.texts
