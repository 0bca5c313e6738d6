WITH shares AS (
  SELECT *, CAST(paid AS DOUBLE) / sum(paid) OVER (PARTITION BY member) AS share, count(*) OVER (PARTITION BY tax_id) AS n_clients
  FROM payments
)
SELECT member AS nudeputadoid, total(paid) AS net_total, count(*) AS n_suppliers,
       first(tax_id ORDER BY paid DESC, tax_id) AS top_tax_id, max(share) AS top_share, sum(share * share) AS concentration,
       sum(if(n_clients = 1, share, 0)) AS exclusive_share
FROM shares GROUP BY member
