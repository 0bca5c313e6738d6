SELECT id, 'id:' || id || ', ' || concat_ws(',', {source_fields:'@:' || coalesce(@, 'None')}) AS message FROM raw_expenses
