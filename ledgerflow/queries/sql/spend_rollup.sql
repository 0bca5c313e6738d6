WITH totals AS (
  SELECT CAST(3 - grouping(numano) - grouping(sguf) - grouping(txtdescricao) AS INTEGER) AS depth, numano, sguf, txtdescricao,
         count(*) AS n_expenses, count(DISTINCT nullif(nucarteiraparlamentar, 0)) AS n_members, total(vlrliquido) AS net_total
  FROM curated_expenses GROUP BY ROLLUP (numano, sguf, txtdescricao)
)
SELECT child.*, CAST(child.net_total AS DOUBLE) / nullif(parent.net_total, 0) AS parent_share
FROM totals AS child LEFT JOIN totals AS parent
  ON parent.depth = child.depth - 1 AND coalesce(parent.numano = child.numano, true) AND coalesce(parent.sguf = child.sguf, true)
