WITH counts AS (
  SELECT field, value, count(*) AS n
  FROM (SELECT unnest([{source_fields:'@'}]) AS field, unnest([{source_fields}]) AS value FROM expense_rows) GROUP BY ALL
)
SELECT field,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS n_null,
       CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS n_empty,
       CAST(coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0) AS BIGINT) AS n_padded,
       count(*) FILTER (value <> '') AS n_distinct,
       CAST(max(length(value)) FILTER (value <> '') AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       max(n) FILTER (value <> '') AS top_count
FROM (SELECT unnest([{source_fields:'@'}]) AS field) LEFT JOIN counts USING (field) GROUP BY field
