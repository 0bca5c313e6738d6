SELECT row_no, idedocumento, gross, disallowed, net, CAST(net - (gross - disallowed) AS DECIMAL(18, 2)) AS difference
FROM claims WHERE difference <> 0
