SELECT id, msg_time, unnest(typed_claim()) FROM accepted_messages WHERE faults() = ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1
