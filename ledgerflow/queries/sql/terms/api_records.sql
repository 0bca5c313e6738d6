SELECT scan_id, page_no, CAST(item_no AS INTEGER) AS item_no, {source_fields:item ->> '@' AS @}
FROM (SELECT scan_id, page_no, unnest(results) AS item, generate_subscripts(results, 1) AS item_no
      FROM api_visits SEMI JOIN finished_scans USING (scan_id))
