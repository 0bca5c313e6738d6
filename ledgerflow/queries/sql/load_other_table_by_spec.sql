SELECT event_id, ts, user_id, event_type, value, props FROM events
QUALIFY row_number() OVER (
  PARTITION BY event_id
  ORDER BY ts DESC NULLS LAST, user_id DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
) = 1
