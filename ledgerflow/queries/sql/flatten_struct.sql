SELECT msg_partition, msg_offset, id, {typed_fields} FROM json_messages
