SELECT *, try(decode(msg_value)) AS text, (msg_time, msg_partition, msg_offset) AS turn FROM topic_messages
