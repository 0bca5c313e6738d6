WITH source AS (SELECT {typed_fields} FROM valid_rows), stored AS (SELECT {typed_fields} FROM curated_expenses),
sides AS (
  SELECT 'both' AS side, * FROM (SELECT * FROM source INTERSECT ALL SELECT * FROM stored)
  UNION ALL SELECT 'source', * FROM (SELECT * FROM source EXCEPT ALL SELECT * FROM stored)
  UNION ALL SELECT 'stored', * FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM source)
), amounts AS (
  SELECT *, if(side <> 'stored', vlrliquido, 0) AS in_source, if(side <> 'source', vlrliquido, 0) AS in_stored FROM sides
)
SELECT numano, nucarteiraparlamentar, count(*) FILTER (side = 'both') AS n_matched,
       count(*) FILTER (side = 'source') AS n_missing, count(*) FILTER (side = 'stored') AS n_surplus,
       total(in_source) AS net_source, total(in_stored) AS net_stored
FROM amounts GROUP BY 1, 2
