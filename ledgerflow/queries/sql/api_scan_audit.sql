SELECT scan_id,
       coalesce(max(fault), if(count(next) < count(*), 'complete', 'loop')) AS outcome,
       CAST(count(*) - count(fault) AS INTEGER) AS n_pages,
       CAST(coalesce(sum(len(results)), 0) AS BIGINT) AS n_records,
       CAST(sum(n_throttled) AS BIGINT) AS n_throttled,
       max(url) FILTER (fault IS NOT NULL) AS resume_url
FROM api_visits GROUP BY scan_id
