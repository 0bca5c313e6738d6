WITH paid AS (
  SELECT year AS numano, category, tax_id, total(net) AS net_total, count(*) AS n_claims FROM claims
  WHERE year IS NOT NULL AND tax_id IS NOT NULL AND net IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(net) > 0
)
SELECT numano, category, CAST(row_number() OVER (PARTITION BY numano, category ORDER BY net_total DESC, tax_id) AS INTEGER) AS place,
       tax_id, net_total, n_claims, CAST(net_total AS DOUBLE) / sum(net_total) OVER (PARTITION BY numano, category) AS share
FROM paid QUALIFY place <= 5
