SELECT credit.row_no, credit.net AS credit, purchase.row_no AS purchase_row_no, purchase.net AS purchase,
       CAST(CAST(credit.issued AS DATE) - CAST(purchase.issued AS DATE) AS INTEGER) AS days_after
FROM (SELECT * FROM claims WHERE net < 0) AS credit
LEFT JOIN (SELECT * FROM claims WHERE net > 0 AND txtnumero <> '') AS purchase
  ON purchase.member = credit.member AND purchase.tax_id = credit.tax_id AND purchase.txtnumero = credit.txtnumero
 AND purchase.issued <= credit.issued
QUALIFY row_number() OVER (PARTITION BY credit.row_no ORDER BY purchase.issued DESC, purchase.row_no DESC) = 1
