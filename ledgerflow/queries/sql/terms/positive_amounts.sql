SELECT * FROM curated_expenses WHERE vlrliquido > 0
