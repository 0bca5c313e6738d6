WITH pauses AS (
  SELECT *, epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY msg_partition ORDER BY msg_time) AS pause
  FROM topic_messages
), runs AS (
  SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY msg_partition ORDER BY msg_time) AS run FROM pauses
)
SELECT msg_partition, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes
FROM runs GROUP BY msg_partition, run
