SELECT member, tax_id, sum(net) AS paid FROM claims
WHERE member IS NOT NULL AND tax_id IS NOT NULL AND net > 0 GROUP BY ALL
