SELECT msg_partition, msg_offset, msg_time, msg_value, turn,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN starts_with(text, 'id:') THEN 'key_value_text'
            WHEN object IS NULL THEN 'not_json_object'
            WHEN coalesce(object ->> 'id', '') = '' THEN 'no_id' END AS reason,
       object ->> 'id' AS id, {source_fields:object ->> '@' AS @}
FROM (SELECT *, CASE WHEN json_type_of(text) = 'OBJECT' THEN text END AS object FROM payloads)
