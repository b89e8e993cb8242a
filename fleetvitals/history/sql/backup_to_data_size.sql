-- uses: listed_backups
WITH backups AS (
    SELECT server_name, database_name, finished_at, max(uncompressed_mb) AS backup_mb FROM listed_backups GROUP BY ALL
), sizes AS (
    SELECT server_name, database_name, collected_at AS measured_at, sum(size_mb) AS data_mb
    FROM (SELECT server_name, database_name, collected_at, file_no, max(size_mb) AS size_mb FROM file_io_stats
          WHERE type_desc = 'ROWS' AND file_no IS NOT NULL AND size_mb IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT b.*, measured_at, data_mb, if(data_mb > 0, backup_mb / data_mb, NULL) AS fill_ratio
FROM backups AS b ASOF LEFT JOIN sizes AS s
    ON b.server_name = s.server_name AND b.database_name = s.database_name AND finished_at >= measured_at
