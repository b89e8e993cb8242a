-- The rows that name a backup.
SELECT * FROM backup_sets WHERE database_name IS NOT NULL AND finished_at IS NOT NULL
