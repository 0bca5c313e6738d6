WITH cells AS (
  SELECT msg_partition, msg_offset, turn, id, unnest([{source_fields:'@'}]) AS field, unnest([{source_fields}]) AS new_value
  FROM accepted_messages
)
SELECT msg_partition, msg_offset, field, id, lag(new_value) OVER earlier AS old_value, new_value FROM cells
WINDOW earlier AS (PARTITION BY id, field ORDER BY turn)
QUALIFY row_number() OVER earlier > 1 AND old_value IS DISTINCT FROM new_value
