WITH latest AS (
  SELECT id, {source_fields}
  FROM (SELECT turn, id, {source_fields} FROM accepted_messages
        UNION ALL SELECT turn, id, {source_fields} FROM pair_messages WHERE status = 'ok')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1
)
SELECT * FROM latest UNION ALL SELECT id, {source_fields} FROM raw_expenses ANTI JOIN latest USING (id)
