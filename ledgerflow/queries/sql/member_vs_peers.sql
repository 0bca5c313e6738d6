WITH totals AS (
  SELECT numano, sguf, txtdescricao, nucarteiraparlamentar, total(vlrliquido) AS net_total
  FROM curated_expenses WHERE numano <> 0 AND nucarteiraparlamentar <> 0 GROUP BY 1, 2, 3, 4
)
SELECT own.*, count(peer.net_total) AS n_peers, avg(peer.net_total) AS peer_mean,
       avg(CAST(peer.net_total < own.net_total AS INTEGER)) AS share_below
FROM totals AS own LEFT JOIN totals AS peer
  ON peer.numano = own.numano AND peer.sguf = own.sguf AND peer.txtdescricao = own.txtdescricao
 AND peer.nucarteiraparlamentar <> own.nucarteiraparlamentar
GROUP BY 1, 2, 3, 4, 5
