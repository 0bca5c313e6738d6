WITH firsts AS (
  SELECT id, turn, msg_time, nudeputadoid, booked_month() AS month, as_money(vlrliquido) AS amount
  FROM accepted_messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn) = 1
), running AS (
  SELECT nudeputadoid, month, id, msg_time, CAST(sum(amount) OVER so_far AS DECIMAL(18, 2)) AS running_total,
         count(*) OVER so_far AS n_claims
  FROM firsts WHERE nudeputadoid <> '' AND month IS NOT NULL AND amount IS NOT NULL
  WINDOW so_far AS (PARTITION BY nudeputadoid, month ORDER BY turn)
)
SELECT * FROM running WHERE running_total > 5000
QUALIFY row_number() OVER (PARTITION BY nudeputadoid, month ORDER BY n_claims) = 1
