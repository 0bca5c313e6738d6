SELECT row_number() OVER (ORDER BY scan_id, page_no, item_no) AS id, scan_id, unnest(typed_claim())
FROM (SELECT * FROM api_records
      QUALIFY row_number() OVER (PARTITION BY {source_fields} ORDER BY scan_id, page_no, item_no) = 1)
WHERE faults() = ''
