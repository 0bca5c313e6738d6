WITH steps AS (
  SELECT *, msg_offset - lag(msg_offset) OVER so_far - 1 AS skipped,
         max(epoch_us(msg_time)) OVER so_far - epoch_us(msg_time) AS lateness
  FROM topic_messages WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(coalesce(sum(skipped), 0) AS BIGINT) AS n_missing, count(*) FILTER (skipped > 0) AS n_gaps,
       count(*) FILTER (lateness > 0) AS n_late, max(lateness) // 1000 AS max_late_ms
FROM steps GROUP BY msg_partition
