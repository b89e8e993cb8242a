SELECT folder, file_name, change_id, changed_at, file_bytes IS NULL AS is_deleted, octet_length(file_bytes) AS n_bytes,
       sha256(file_bytes) AS sha256_hex, count(DISTINCT change_id) OVER path AS n_changes
FROM export_changes
WINDOW path AS (PARTITION BY folder, file_name)
QUALIFY row_number() OVER (path ORDER BY changed_at DESC, change_id DESC) = 1
