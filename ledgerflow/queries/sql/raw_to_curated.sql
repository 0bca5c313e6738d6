WITH offered AS (SELECT id, unnest(typed_claim()) FROM raw_expenses WHERE faults() = ''),
new AS (SELECT {typed_fields} FROM offered EXCEPT SELECT {typed_fields} FROM curated_expenses),
firsts AS (SELECT min(id) AS raw_id, {typed_fields} FROM offered GROUP BY ALL)
SELECT (SELECT last_id FROM last_stored) + row_number() OVER (ORDER BY raw_id) AS id, firsts.*
FROM firsts SEMI JOIN new ON ({typed_fields:firsts.@}) IS NOT DISTINCT FROM ({typed_fields:new.@})
