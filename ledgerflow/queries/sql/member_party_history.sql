WITH months AS (
  SELECT member, month, upper(trim(sgpartido, ' ')) AS party FROM claims
  WHERE member IS NOT NULL AND month IS NOT NULL AND party <> '' GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY member, month ORDER BY count(*) DESC, party) = 1
), spells AS (
  SELECT *, max(month) OVER (PARTITION BY member) AS latest,
         row_number() OVER (PARTITION BY member ORDER BY month) - row_number() OVER (PARTITION BY member, party ORDER BY month) AS spell
  FROM months
)
SELECT member AS nudeputadoid, min(month) AS first_month, max(month) AS last_month, party,
       CAST(count(*) AS INTEGER) AS n_months, max(month) = max(latest) AS is_current
FROM spells GROUP BY member, party, spell
