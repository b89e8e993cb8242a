-- uses: files_after_changes as export_files, consolidate_exports
SELECT *, instance_name IN (
           SELECT folder FROM export_changes AS c WHERE c.file_name LIKE '%.csv' AND c.file_name NOT LIKE '.%') AS touched
FROM consolidate_exports
