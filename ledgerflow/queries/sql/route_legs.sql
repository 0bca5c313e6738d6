WITH stops AS (
  SELECT *, [upper(trim(s, ' ')) FOR s IN string_split(txttrecho, '/') IF trim(s, ' ') <> ''] AS places FROM positive_amounts
), hops AS (
  SELECT id, nucarteiraparlamentar, vlrliquido, unnest(places) AS origin, unnest(places[2:]) AS destination FROM stops
), legs AS (
  SELECT *, CAST(vlrliquido AS DOUBLE) / count(*) OVER (PARTITION BY id) AS share FROM hops WHERE origin <> destination
)
SELECT origin, destination, count(*) AS n_legs, count(DISTINCT nullif(nucarteiraparlamentar, 0)) AS n_members,
       sum(share) AS net_allocated
FROM legs GROUP BY 1, 2
