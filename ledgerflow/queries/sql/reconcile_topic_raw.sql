WITH counts AS (SELECT id, count(*) AS n FROM accepted_messages GROUP BY id),
compared AS (
  SELECT id, sent.id IS NOT NULL AS is_sent, stored.id IS NOT NULL AS is_stored,
         list_sum([{source_fields:CAST(sent.@ IS DISTINCT FROM stored.@ AS INTEGER)}]) AS n_differing
  FROM latest_messages AS sent FULL JOIN raw_expenses AS stored USING (id)
)
SELECT id,
       CASE WHEN NOT is_stored THEN 'not_stored' WHEN NOT is_sent THEN 'not_published'
            WHEN n_differing = 0 THEN 'current' ELSE 'stale' END AS status,
       coalesce(n, 0) AS n_messages, CAST(if(is_sent AND is_stored, n_differing, NULL) AS INTEGER) AS n_fields_differing
FROM compared LEFT JOIN counts USING (id)
