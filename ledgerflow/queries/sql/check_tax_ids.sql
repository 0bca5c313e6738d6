WITH paid AS (
  SELECT coalesce(tax_id, '') AS tax_id, count(*) AS n_claims, total(net) AS net_total FROM claims GROUP BY 1
), remainders AS (
  SELECT *, [ascii(tax_id[i]) - 48 FOR i IN range(1, 15)] AS digits,
         list_sum([digits[i] * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 13)]) % 11 AS r13,
         list_sum([digits[i] * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 14)]) % 11 AS r14
  FROM paid
)
SELECT tax_id,
       CASE WHEN tax_id = '' THEN 'missing' WHEN length(tax_id) = 11 THEN 'person' WHEN length(tax_id) <> 14 THEN 'bad_length'
            WHEN digits[13] = if(r13 < 2, 0, 11 - r13) AND digits[14] = if(r14 < 2, 0, 11 - r14) THEN 'firm_ok'
            ELSE 'firm_bad' END AS status,
       n_claims, net_total
FROM remainders
