WITH spelt AS (
  SELECT *, count(*) OVER (PARTITION BY tax_id, spelling) AS n
  FROM (SELECT *, nullif(trim(txtfornecedor, ' '), '') AS spelling FROM claims WHERE tax_id IS NOT NULL)
)
SELECT tax_id, first(spelling ORDER BY n DESC, spelling) FILTER (spelling IS NOT NULL) AS name,
       count(DISTINCT spelling) AS n_spellings, count(*) AS n_claims, count(DISTINCT member) AS n_members,
       min(month) AS first_month, max(month) AS last_month, total(net) AS net_total
FROM spelt GROUP BY tax_id
