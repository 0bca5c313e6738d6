SELECT id, faults() = '' AS is_valid, unnest(if(faults() = '', typed_claim(), NULL))
FROM (SELECT id, {typed_fields} FROM latest_messages
      UNION ALL
      SELECT id, {typed_fields} FROM raw_expenses ANTI JOIN latest_messages USING (id))
