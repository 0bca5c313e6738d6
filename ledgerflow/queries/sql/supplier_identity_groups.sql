WITH RECURSIVE named AS (
  SELECT DISTINCT tax_id, plain_name() AS name FROM claims WHERE tax_id IS NOT NULL AND name NOT IN ('', 'FORNECEDORACONFIRMAR')
), suppliers AS (
  SELECT tax_id, count(*) AS n FROM claims WHERE tax_id IS NOT NULL GROUP BY tax_id
), reached AS (
  SELECT tax_id, tax_id AS other FROM suppliers
  UNION
  SELECT reached.tax_id, far.tax_id FROM reached JOIN named AS near ON near.tax_id = reached.other JOIN named AS far ON far.name = near.name
)
SELECT reached.tax_id, min(other) AS group_id, count(*) AS group_size, CAST(sum(n) AS BIGINT) AS group_claims
FROM reached JOIN suppliers ON suppliers.tax_id = other GROUP BY reached.tax_id
