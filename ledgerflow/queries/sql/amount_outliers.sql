WITH quartiles AS (
  SELECT numano, txtdescricao, list_sort(list(vlrliquido))[(count(*) + 3) // 4] AS q1,
         list_sort(list(vlrliquido))[(3 * count(*) + 3) // 4] AS q3
  FROM positive_amounts GROUP BY 1, 2
)
SELECT id, numano, txtdescricao, nucarteiraparlamentar, vlrliquido, q1, q3, CAST(q3 + 3 * (q3 - q1) AS DECIMAL(18, 2)) AS fence
FROM positive_amounts JOIN quartiles USING (numano, txtdescricao) WHERE vlrliquido > fence
