WITH used AS (
  SELECT *, count(*) OVER (PARTITION BY member) AS size
  FROM (SELECT DISTINCT member, tax_id FROM claims WHERE member IS NOT NULL AND tax_id IS NOT NULL)
)
SELECT a.member AS member_a, b.member AS member_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM used AS a JOIN used AS b ON a.tax_id = b.tax_id AND a.member < b.member
GROUP BY a.member, b.member, a.size, b.size
HAVING count(*) >= 10 AND 20 * count(*) >= 3 * (a.size + b.size - count(*))
