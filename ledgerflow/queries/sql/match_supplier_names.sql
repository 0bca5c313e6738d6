WITH names AS (SELECT plain_name() AS name, count(*) AS n FROM expense_rows WHERE length(name) >= 8 GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.n AS n_claims_a, b.n AS n_claims_b
FROM names AS a JOIN names AS b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE levenshtein(a.name, b.name) = 1
