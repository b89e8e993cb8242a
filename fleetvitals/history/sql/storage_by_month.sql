WITH files AS (
    SELECT instance_name, server_name, collected_at, database_name, file_no, type_desc, max(size_mb) AS size_mb
    FROM file_io_stats
    WHERE COLUMNS('database_name|file_no|size_mb') IS NOT NULL AND type_desc IN ('ROWS', 'LOG') GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(collected_at))::TIMESTAMP, max(collected_at), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM files
), counted AS (
    SELECT * FROM months JOIN files ON collected_at < month_start + INTERVAL 1 MONTH
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY month_start, instance_name, server_name)
)
SELECT month_start, instance_name, count(DISTINCT (instance_name, server_name)) AS n_servers,
       count(DISTINCT (instance_name, server_name)) FILTER (collected_at < month_start) AS n_carried,
       sum(if(type_desc = 'ROWS', size_mb, 0)) AS data_mb, sum(if(type_desc = 'LOG', size_mb, 0)) AS log_mb
FROM counted GROUP BY month_start, ROLLUP (instance_name)
