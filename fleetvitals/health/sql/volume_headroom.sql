-- uses: latest_records
WITH volumes AS (
    SELECT instance_name, server_name, {ascii_upper: {column: 'volume_mount_point'}} AS mount_point,
           1024 * min({number: {column: 'Available Size (GB)'}}) AS free_mb
    FROM latest_records WHERE title = 'Volume Info' AND {has_text: mount_point} GROUP BY ALL
), placed AS (
    SELECT instance_name, server_name, mount_point, {number: {column: 'Total Size in MB'}} AS size_mb,
           coalesce({number: {column: 'growth'}}, 0)
               * if({boolean: {column: 'is_percent_growth'}}, size_mb / 100, 1 / 128) AS growth_mb
    FROM latest_records JOIN volumes USING (instance_name, server_name)
    WHERE title = 'File Sizes and Space' AND size_mb IS NOT NULL
      AND starts_with({ascii_upper: {column: 'Physical Name'}}, mount_point)
    QUALIFY row_number() OVER (PARTITION BY file_id, record_no ORDER BY length(mount_point) DESC) = 1
)
SELECT instance_name, server_name, mount_point, free_mb, count(size_mb) AS n_files,
       coalesce(sum(size_mb), 0) AS files_mb, coalesce(sum(growth_mb), 0) AS next_growth_mb
FROM volumes LEFT JOIN placed USING (instance_name, server_name, mount_point) GROUP BY ALL
