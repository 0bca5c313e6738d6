WITH floats AS (
  SELECT row_no,
         CASE WHEN is_blank(vlrliquido) THEN 0 WHEN is_number(vlrliquido) THEN TRY_CAST(stripped(vlrliquido) AS DOUBLE) END AS net,
         CASE WHEN is_blank(vlrrestituicao) THEN 0 WHEN is_number(vlrrestituicao) THEN TRY_CAST(stripped(vlrrestituicao) AS DOUBLE) END AS refund
  FROM expense_rows
)
SELECT row_no, if(isfinite(net), net, NULL) AS vlrliquido, if(isfinite(refund), refund, NULL) AS vlrrestituicao FROM floats
