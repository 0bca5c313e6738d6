WITH cells AS (
  SELECT row_no, unnest([{typed_fields:'@'}]) AS field, unnest([{typed_fields}]) AS value, bad
  FROM (SELECT *, string_split(faults(), ',') AS bad FROM expense_rows)
)
SELECT field,
       CASE WHEN is_blank(value) THEN 'defaulted'
            WHEN NOT list_contains(bad, field) THEN 'valid'
            WHEN field IN ('sgpartido', 'sguf', 'txtdescricao', 'txttrecho') THEN 'too_long'
            WHEN field IN ('numano', 'nucarteiraparlamentar') AND is_whole(value) THEN 'out_of_range'
            WHEN field IN ('vlrliquido', 'vlrrestituicao') AND is_number(value) THEN 'out_of_range'
            ELSE 'malformed' END AS outcome,
       count(*) AS n_rows, min(row_no) AS first_row_no, first(value ORDER BY row_no) AS first_value
FROM cells GROUP BY 1, 2
