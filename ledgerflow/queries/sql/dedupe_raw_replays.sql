SELECT min(id) AS id, count(*) AS n_copies, {source_fields} FROM raw_expenses GROUP BY ALL
