WITH fields AS (SELECT unnest([{source_fields:'@'}]) AS field),
cells AS (SELECT row_no, unnest([{source_fields:'@'}]) AS field, unnest([{source_fields}]) AS value FROM expense_rows),
together AS (
  SELECT a.field AS determinant, b.field AS dependent, a.value, b.value AS other, count(*) AS n
  FROM cells a JOIN cells b USING (row_no) WHERE a.value <> '' GROUP BY ALL
),
per_value AS (
  SELECT determinant, dependent, value, sum(n) AS n_all, max(n) AS n_most, count(*) AS n_others FROM together GROUP BY ALL
)
SELECT determinant, dependent, CAST(coalesce(sum(n_all), 0) AS BIGINT) AS n_rows, count(value) AS n_values,
       count(*) FILTER (n_others > 1) AS n_conflicting, CAST(coalesce(sum(n_all - n_most), 0) AS BIGINT) AS n_violations,
       sum(n_most) / sum(n_all) AS strength
FROM (SELECT a.field AS determinant, b.field AS dependent FROM fields a JOIN fields b ON a.field <> b.field)
LEFT JOIN per_value USING (determinant, dependent) GROUP BY ALL
