-- Neither the order of the notices nor a compaction shows in the rows.
-- uses: files_after_changes as export_files, consolidate_exports
SELECT * FROM consolidate_exports
