WITH rewritten AS (
  SELECT faults() AS repaired_fields, * REPLACE (
    whole_again(numano) AS numano, whole_again(nucarteiraparlamentar) AS nucarteiraparlamentar,
    number_again(vlrliquido) AS vlrliquido, number_again(vlrrestituicao) AS vlrrestituicao,
    if(regexp_full_match(datemissao, '\d\d/\d\d/\d{4}'), array_to_string(list_reverse(string_split(datemissao, '/')), '-'), datemissao)
      AS datemissao)
  FROM expense_rows WHERE faults() <> ''
)
SELECT row_no, unnest(typed_claim()), repaired_fields FROM rewritten WHERE faults() = ''
