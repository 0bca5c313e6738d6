SELECT msg_partition, msg_offset, msg_time, reason, CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
FROM json_messages WHERE reason IS NOT NULL
