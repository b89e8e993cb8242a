WITH files AS (
    SELECT *, NOT contains(folder, '/') AND file_name LIKE '%.csv' AND file_name NOT LIKE '.%' AS is_export
    FROM export_files WHERE folder <> ''
)
SELECT split_part(folder, '/', 1) AS instance_name,
       count(*) FILTER (is_export) AS n_exports,
       coalesce(sum(octet_length(file_bytes)) FILTER (is_export), 0)::BIGINT AS export_bytes,
       max(modified_at) FILTER (is_export) AS newest_export,
       count(*) FILTER (NOT is_export) AS n_ignored,
       min(folder || '_healthcheck_info') FILTER (is_export) AS dataset_name
FROM files GROUP BY 1
