SELECT min(id) AS id, count(*) AS n_copies, {typed_fields} FROM curated_expenses GROUP BY ALL
