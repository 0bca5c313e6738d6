SELECT msg_partition, msg_offset, reason, id, {source_fields} FROM json_messages
