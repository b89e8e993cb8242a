-- uses: listed_backups
SELECT server_name, database_name, finished_at, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
       last(recovery_model ORDER BY collected_at, recovery_model) FILTER (recovery_model IS NOT NULL) AS recovery_model,
       last(uncompressed_mb ORDER BY collected_at, uncompressed_mb) FILTER (uncompressed_mb IS NOT NULL) AS uncompressed_mb,
       last(elapsed_sec ORDER BY collected_at, elapsed_sec) FILTER (elapsed_sec IS NOT NULL) AS elapsed_sec
FROM listed_backups GROUP BY 1, 2, 3
