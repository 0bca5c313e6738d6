SELECT id, {source_fields} FROM latest_messages
