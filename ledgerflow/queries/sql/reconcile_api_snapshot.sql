WITH api AS (SELECT scan_id, {source_fields:coalesce(@, '') AS @} FROM api_records),
bulk AS (SELECT scan_id, {source_fields:coalesce(@, '') AS @} FROM filtered_rows),
sides AS (
  SELECT scan_id, 'both' AS side FROM (SELECT * FROM api INTERSECT ALL SELECT * FROM bulk)
  UNION ALL SELECT scan_id, 'api' FROM (SELECT * FROM api EXCEPT ALL SELECT * FROM bulk)
  UNION ALL SELECT scan_id, 'bulk' FROM (SELECT * FROM bulk EXCEPT ALL SELECT * FROM api)
)
SELECT scan_id, count(*) FILTER (side = 'both') AS n_matched, count(*) FILTER (side = 'api') AS n_only_api,
       count(*) FILTER (side = 'bulk') AS n_only_export
FROM finished_scans LEFT JOIN sides USING (scan_id) GROUP BY scan_id
