SELECT * FROM accepted_messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1
