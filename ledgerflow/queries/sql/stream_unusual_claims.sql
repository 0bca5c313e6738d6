WITH thresholds AS (
  SELECT txtdescricao AS category, list_sort(list(vlrliquido))[(99 * count(*) + 99) // 100] AS threshold
  FROM positive_amounts GROUP BY 1
)
SELECT msg_partition, msg_offset, id, category, as_money(vlrliquido) AS amount, threshold
FROM accepted_messages JOIN thresholds ON category = coalesce(txtdescricao, '') WHERE amount > threshold
