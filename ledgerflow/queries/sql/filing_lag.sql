WITH counts AS (
  SELECT year AS numano, CAST(12 * (year - year(issued)) + month(month) - month(issued) AS INTEGER) AS lag_months, count(*) AS n_claims
  FROM claims WHERE month IS NOT NULL AND issued IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(n_claims) OVER (PARTITION BY numano ORDER BY lag_months) / sum(n_claims) OVER (PARTITION BY numano) AS cumulative_share
FROM counts
