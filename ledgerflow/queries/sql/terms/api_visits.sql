WITH RECURSIVE walk AS (
  SELECT scan_id, 1 AS page_no,
         'https://api.example.invalid/v1/dataset/' || dataset || '/' || table_name || '/data/?'
           || coalesce(array_to_string([f.field || '=' || url_encode(coalesce(f.wanted, '')) || '&' FOR f IN filters], ''), '')
           || 'page=1' AS url,
         [url] AS seen
  FROM api_scans
  UNION ALL
  SELECT scan_id, page_no + 1, next, list_append(seen, next)
  FROM walk JOIN api_answers USING (url) WHERE next IS NOT NULL AND NOT list_contains(seen, next)
)
SELECT scan_id, page_no, url, if(n_throttled IS NULL, 'no_response', fault) AS fault, next, results,
       coalesce(n_throttled, 0) AS n_throttled
FROM walk LEFT JOIN api_answers USING (url)
