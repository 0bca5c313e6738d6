SELECT to_timestamp(300 * floor(epoch_us(msg_time) / 300000000)) AS window_start, count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes,
       count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected
FROM json_messages GROUP BY 1
