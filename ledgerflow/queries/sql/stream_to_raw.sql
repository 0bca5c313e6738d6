SELECT id, {source_fields} FROM latest_messages
UNION ALL
SELECT id, {source_fields} FROM raw_expenses ANTI JOIN latest_messages USING (id)
