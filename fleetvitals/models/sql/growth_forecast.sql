WITH points AS (
    SELECT server_name, database_name, file_no, epoch(collected_at) / 86400 AS day, max(size_mb) AS size_mb
    FROM file_io_stats WHERE COLUMNS('database_name|file_no|size_mb') IS NOT NULL GROUP BY ALL
)
SELECT server_name, database_name, file_no, count(*) AS n_points, arg_max(size_mb, day) AS last_mb,
       if(abs(regr_slope(size_mb, day)) < 1e-7, 0, regr_slope(size_mb, day)) AS mb_per_day,
       regr_intercept(size_mb, day) + regr_slope(size_mb, day) * (max(day) + 90) AS forecast_mb
FROM points GROUP BY 1, 2, 3 HAVING n_points >= 3
