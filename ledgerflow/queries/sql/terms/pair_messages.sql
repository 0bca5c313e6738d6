WITH parts AS (
  SELECT *, nullif(instr(text, ', '), 0) AS stop, text[4:stop - 1] AS own_id, text[stop + 2:] AS body,
         '(' || concat_ws('|', {source_fields:'@'}) || '):' AS name
  FROM payloads WHERE starts_with(text, 'id:')
), cut AS (
  SELECT *, regexp_extract_all(',' || body, ',' || name, 1) AS found,
         regexp_split_to_array(',' || body, ',' || name)[2:] AS texts,
         CASE WHEN stop IS NULL OR own_id = '' OR NOT regexp_matches(body, '^' || name) THEN 'malformed'
              WHEN len(list_distinct(found)) < len(found) THEN 'ambiguous' ELSE 'ok' END AS status
  FROM parts
)
SELECT msg_partition, msg_offset, turn, status, if(status = 'ok', own_id, NULL) AS id,
       {source_fields:if(status = 'ok', nullif(texts[list_position(found, '@')], 'None'), NULL) AS @}
FROM cut
