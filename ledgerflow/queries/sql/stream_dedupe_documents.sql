SELECT idedocumento, coalesce(numparcela, '') AS numparcela, first(id ORDER BY turn) AS id, min(msg_time) AS msg_time,
       first(vlrliquido ORDER BY turn) AS vlrliquido, count(*) AS n_messages, count(DISTINCT id) AS n_ids
FROM accepted_messages WHERE has_document() GROUP BY 1, 2
