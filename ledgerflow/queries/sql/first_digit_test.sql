WITH members AS (
  SELECT nucarteiraparlamentar, list(CAST(regexp_extract(CAST(vlrliquido AS VARCHAR), '[1-9]') AS INTEGER)) AS digits
  FROM positive_amounts WHERE nucarteiraparlamentar <> 0 GROUP BY 1
), cells AS (
  SELECT nucarteiraparlamentar, len(digits) AS n, digit, len([d FOR d IN digits IF d = digit]) AS observed,
         len(digits) * log10(1 + 1 / digit) AS expected
  FROM members, range(1, 10) AS all_digits(digit)
)
SELECT nucarteiraparlamentar, max(n) AS n_expenses, sum(pow(observed - expected, 2) / expected) AS chi_square,
       CAST(first(digit ORDER BY observed - expected DESC, digit) AS INTEGER) AS excess_digit
FROM cells GROUP BY 1
