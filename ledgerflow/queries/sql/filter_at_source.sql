SELECT scan_id, row_no, idedocumento, txtfornecedor, vlrliquido FROM filtered_rows
