SELECT row_no,
       CASE WHEN idedocumento IS NULL THEN 'null_key' WHEN idedocumento = '' THEN 'empty_key'
            ELSE strict_refusal() END AS reason
FROM sized_rows WHERE reason IS NOT NULL
