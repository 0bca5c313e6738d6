WITH firsts AS (
  SELECT url, min(response_id) FILTER (status <> 429) AS answer_id FROM api_responses GROUP BY url
), waits AS (
  SELECT url, count(*) FILTER (status = 429 AND (answer_id IS NULL OR response_id < answer_id)) AS n_throttled
  FROM api_responses JOIN firsts USING (url) GROUP BY url
), pages AS (
  SELECT firsts.url, status, CASE WHEN status = 200 AND json_type_of(body) = 'OBJECT' THEN body END AS object
  FROM firsts LEFT JOIN api_responses ON response_id = answer_id
)
SELECT url, n_throttled,
       CASE WHEN status IS NULL THEN 'throttled' WHEN status <> 200 THEN 'http_error'
            WHEN json_type(object, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'bad_body' END AS fault,
       if(fault IS NULL, nullif(object ->> 'next', ''), NULL) AS next,
       if(fault IS NULL, json_extract(object, '$.results[*]'), NULL) AS results
FROM pages JOIN waits USING (url)
