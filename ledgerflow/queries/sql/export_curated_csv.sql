SELECT id, numano AS folder_year, CAST(numano AS VARCHAR) AS numano,
       coalesce(regexp_replace(strftime(datemissao, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', ''), '') AS datemissao,
       sgpartido, sguf, txtdescricao, CAST(vlrliquido AS VARCHAR) AS vlrliquido,
       CAST(vlrrestituicao AS VARCHAR) AS vlrrestituicao,
       CAST(nucarteiraparlamentar AS VARCHAR) AS nucarteiraparlamentar, txttrecho
FROM curated_expenses
