SELECT msg_partition, msg_offset, msg_time, CAST(make_timestamp(epoch_us(msg_time)) AS DATE) AS msg_day,
       msg_key IS NOT NULL AS has_key, CAST(octet_length(msg_value) AS INTEGER) AS value_bytes,
       sha256(msg_value) AS value_sha256,
       coalesce(array_to_string([h.key FOR h IN headers IF h.key IS NOT NULL], ','), '') AS header_keys
FROM topic_messages
