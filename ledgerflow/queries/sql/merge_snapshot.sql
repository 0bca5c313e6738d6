WITH standing AS (
  SELECT is_current, row_no, idedocumento, coalesce(numparcela, '') AS instalment, typed_claim() AS typed
  FROM (SELECT false AS is_current, * FROM prior_expense_rows UNION ALL SELECT true, * FROM expense_rows)
  WHERE has_document() AND faults() = ''
  QUALIFY row_number() OVER (PARTITION BY is_current, idedocumento, instalment ORDER BY row_no DESC) = 1
), stored AS (
  SELECT row_number() OVER (ORDER BY row_no) AS old_id, idedocumento, instalment, typed AS old FROM standing WHERE NOT is_current
)
SELECT coalesce(old_id, (SELECT count(*) FROM stored) + row_number() OVER (PARTITION BY old_id IS NULL ORDER BY row_no)) AS id,
       idedocumento, instalment AS numparcela,
       CASE WHEN old_id IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM typed THEN 'updated' ELSE 'kept' END AS merge_action,
       unnest(typed)
FROM standing LEFT JOIN stored USING (idedocumento, instalment) WHERE is_current
