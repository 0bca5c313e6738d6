WITH placed AS (
  SELECT numano, nucarteiraparlamentar, CAST(sum(vlrliquido) - sum(vlrrestituicao) AS DECIMAL(18, 2)) AS spend, count(*) AS n_expenses,
         CAST(row_number() OVER (PARTITION BY numano ORDER BY spend DESC, nucarteiraparlamentar) AS INTEGER) AS place
  FROM curated_expenses WHERE numano <> 0 AND nucarteiraparlamentar <> 0 GROUP BY 1, 2
)
SELECT now.numano, now.place, now.nucarteiraparlamentar, now.spend, now.n_expenses, before.place AS previous_place
FROM placed AS now LEFT JOIN placed AS before
  ON before.numano = CAST(now.numano AS BIGINT) - 1 AND before.nucarteiraparlamentar = now.nucarteiraparlamentar
WHERE now.place <= 10
