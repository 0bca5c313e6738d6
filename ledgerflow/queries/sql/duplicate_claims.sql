SELECT tax_id, upper(trim(txtnumero, ' ')) AS invoice, gross, count(DISTINCT idedocumento) AS n_documents,
       count(DISTINCT member) AS n_members, min(row_no) AS first_row_no, CAST(gross * (n_documents - 1) AS DECIMAL(18, 2)) AS excess
FROM claims WHERE tax_id IS NOT NULL AND has_document() AND gross > 0 AND regexp_matches(txtnumero, '[0-9]')
GROUP BY 1, 2, 3 HAVING n_documents > 1
