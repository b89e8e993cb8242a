-- uses: checked_exports
SELECT file_id, instance_name, file_name, reason, first_bad_record, n_bytes
FROM checked_exports WHERE reason IS NOT NULL
