SELECT dataset || '/' || table_name || '.csv.gz' AS path, file_id, octet_length(content) AS n_bytes,
       sha256(content) AS sha256, count(*) OVER (PARTITION BY dataset, table_name) AS n_downloads
FROM snapshot_files WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, table_name ORDER BY fetched_at DESC, file_id DESC) = 1
